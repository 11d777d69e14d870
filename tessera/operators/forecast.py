"""Forecast of each gym's visits per day, to plan its staff.

Visits are taken as Poisson counts whose mean is the gym's level times the
weekday's factor.  For a complete grid of gyms and days the best fit of that
model is a product of plain averages, so it takes one aggregate and no
iteration.  Each gym's own weekdays then correct it, as far as their visits
outweigh ``PRIOR_VISITS``.  Older days count less, so a lasting change shows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A day this many days before the forecast counts half as much as the last one.
HALF_LIFE_DAYS = 180
# Visits that a gym's weekday must have before its own average weighs as much as the common pattern.
PRIOR_VISITS = 50


def daily_visits(visits: DataFrame) -> DataFrame:
    """Visits per gym and day; rows equal in gym, date, code and both times are one visit."""
    distinct = visits.select("gym_code", "visit_date", "personal_code", "time_in", "time_out").distinct()
    return distinct.groupBy("gym_code", "visit_date").agg(F.count(F.lit(1)).alias("visits"))


def _weight(day: str, start: dt.date) -> Column:
    return F.pow(F.lit(0.5), F.datediff(F.lit(start), day) / HALF_LIFE_DAYS)


def forecast_visits(daily: DataFrame, gyms: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Expected visits of every gym on each of ``days`` days from ``start``, learned from the days before.

    Days without a row in ``daily`` had no visits.  A gym never visited is expected to have none.
    """
    history = daily.where(F.col("visit_date") < F.lit(start)).withColumn("weight", _weight("visit_date", start))
    span = history.agg(F.min("visit_date").alias("first")).select(
        F.explode(F.sequence("first", F.date_sub(F.lit(start), 1))).alias("day"))
    weekdays = span.groupBy(F.weekday("day").alias("weekday")).agg(F.sum(_weight("day", start)).alias("time"))
    seen = history.groupBy("gym_code", F.weekday("visit_date").alias("weekday")).agg(F.sum(F.col("visits") * F.col("weight")).alias("seen"))

    # One row for each gym and weekday from here on.
    cells = (gyms.select("gym_code").distinct().withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
             .join(weekdays, "weekday", "left").join(seen, ["gym_code", "weekday"], "left").fillna(0.0, ["time", "seen"]))
    total = lambda column, *keys: F.sum(column).over(Window.partitionBy(*keys))
    # The gym's visits times the weekday's, over all visits: what the common pattern gives this cell.
    common = cells.withColumn("common", F.coalesce(
        F.try_divide(total("seen", "gym_code") * total("seen", "weekday"), total("seen")), F.lit(0.0)))
    own = (F.col("seen") + PRIOR_VISITS) / (F.col("common") + PRIOR_VISITS)
    expected = F.coalesce(F.try_divide(F.col("common") * own, F.col("time")), F.lit(0.0))
    ahead = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1))))
    return (common.select("gym_code", "weekday", expected.alias("visits_expected")).withColumn("visit_date", ahead)
            .where(F.weekday("visit_date") == F.col("weekday")).select("gym_code", "visit_date", "visits_expected"))


def forecast_error(daily: DataFrame, gyms: DataFrame, start: dt.date, days: int) -> DataFrame:
    """One row: the root mean squared error over known days from ``start``, and that of repeating the ``days`` days before them."""
    actual = daily.select("gym_code", "visit_date", F.col("visits").alias("actual"))
    before = daily.select("gym_code", F.date_add("visit_date", days).alias("visit_date"), F.col("visits").alias("repeated"))
    judged = (forecast_visits(daily, gyms, start, days).join(actual, ["gym_code", "visit_date"], "left")
              .join(before, ["gym_code", "visit_date"], "left").fillna(0, ["actual", "repeated"]))
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col(guess) - F.col("actual"), F.lit(2))))
    return judged.agg(error("visits_expected").alias("rmse"), error("repeated").alias("rmse_repeated"))
