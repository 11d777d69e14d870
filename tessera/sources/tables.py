"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (rather than inferring one) keeps a job's
column types stable when a file is missing a column or a writer changed its
types: Spark casts what it can and fails loudly on what it cannot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GYMS = T.StructType([
    T.StructField("gym_id", T.LongType()),
    T.StructField("gym_code", T.StringType()),
    T.StructField("entry_system", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("opened_on", T.DateType()),
])

CALENDAR_DAYS = T.StructType([
    T.StructField("date_key", T.DateType()),
    T.StructField("day_number_of_month", T.IntegerType()),
    T.StructField("month_number_of_year", T.IntegerType()),
    T.StructField("year_number", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("month_name", T.StringType()),
])

MEMBERS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("personal_code", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("home_gym_code", T.StringType()),
    T.StructField("joined_on", T.DateType()),
])

STAGING_VISITS = T.StructType([
    T.StructField("v_id", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("visit_date", T.DateType()),
    T.StructField("gym_code", T.StringType()),
    T.StructField("personal_code", T.StringType()),
    T.StructField("visitor_name", T.StringType()),
    T.StructField("time_in", T.IntegerType()),
    T.StructField("time_out", T.IntegerType()),
    T.StructField("require_manual_processing", T.IntegerType()),
])

VISIT_FACTS = T.StructType([
    T.StructField("visit_id", T.LongType()),
    T.StructField("gym_id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("visit_date_key", T.DateType()),
    T.StructField("visit_duration", T.IntegerType()),
    T.StructField("day_part", T.StringType()),
])

HOTEL_DOCS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

SOCIAL_NODES = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

SOCIAL_EDGES = T.StructType([
    T.StructField("edge_id", T.LongType()),
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("rel_type", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

MOVE_ATTEMPTS = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("row_num", T.IntegerType()),
    T.StructField("col_num", T.IntegerType()),
    T.StructField("mark", T.StringType()),
    T.StructField("attempted_at", T.TimestampNTZType()),
])

REVIEW_DECISIONS = T.StructType([
    T.StructField("decision_id", T.LongType()),
    T.StructField("v_id", T.LongType()),
    T.StructField("decided_at", T.TimestampNTZType()),
    T.StructField("decision", T.StringType()),
    T.StructField("visit_date", T.DateType()),
    T.StructField("gym_code", T.StringType()),
    T.StructField("personal_code", T.StringType()),
    T.StructField("visitor_name", T.StringType()),
    T.StructField("time_in", T.IntegerType()),
    T.StructField("time_out", T.IntegerType()),
])

GRAPH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("action", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("target_key", T.StringType()),
    T.StructField("rel_type", T.StringType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "gyms": GYMS,
    "calendar_days": CALENDAR_DAYS,
    "members": MEMBERS,
    "staging_visits": STAGING_VISITS,
    "visit_facts": VISIT_FACTS,
    "hotel_docs": HOTEL_DOCS,
    "social_nodes": SOCIAL_NODES,
    "social_edges": SOCIAL_EDGES,
    "move_attempts": MOVE_ATTEMPTS,
    "review_decisions": REVIEW_DECISIONS,
    "graph_requests": GRAPH_REQUESTS,
}

STAGING_COLUMNS = [f.name for f in STAGING_VISITS.fields]

# Work columns that the load adds to the staging table.
STAGING_WORK_COLUMNS = [
    T.StructField("times_processed_automatically", T.IntegerType()),
    T.StructField("day_part", T.StringType()),
    T.StructField("visit_duration", T.IntegerType()),
]

STAGING_WIDE = T.StructType(STAGING_VISITS.fields + STAGING_WORK_COLUMNS)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the input tables of one folder, by attribute name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)
