"""Reports on who comes to the gyms, from the visits that the whole load accepts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.attendance import retention, shared_passes
from tessera.operators.common import checkpointed
from tessera.operators.forecast import daily_visits, forecast_error, forecast_visits
from tessera.plans.gym_load import VisitLoad
from tessera.session import new_run_dir
from tessera.sources.sinks import write_table
from tessera.sources.tables import Tables

FORECAST_START = dt.date(2026, 1, 1)
FORECAST_DAYS = 28


def _load(spark: SparkSession, tables_dir: str, state: str) -> VisitLoad:
    load = VisitLoad(spark, tables_dir, state)
    load.run()
    return load


def pass_sharing_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal codes that were in several gyms at the same time, a sign that people share a pass."""
    load = _load(spark, tables_dir, new_run_dir(spark, "pass_sharing"))
    return shared_passes(load.loaded_rows(sorted(load.committed())))


def member_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the members who first came in a month still visit in each later month."""
    return retention(_load(spark, tables_dir, new_run_dir(spark, "retention")).fact_table())


def gym_visit_forecast(spark: SparkSession, tables_dir: str, start: dt.date = FORECAST_START, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected visits of each gym on each of the next ``days`` days.

    The error of the same forecast over the last ``days`` days before ``start``,
    made without them, is written beside the load's tables.
    """
    state = new_run_dir(spark, "visit_forecast")
    load = _load(spark, tables_dir, state)
    daily = checkpointed(daily_visits(load.loaded_rows(sorted(load.committed()))))
    gyms = Tables(spark, tables_dir).gyms
    write_table(forecast_error(daily, gyms, start - dt.timedelta(days=days), days), f"{state}/forecast_error")
    return forecast_visits(daily, gyms, start, days)
