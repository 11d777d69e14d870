"""Gym-visit warehouse jobs over a folder of input tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
write tables put them in a fresh folder under the session's work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import approx
from tessera.operators.common import assign_keys, checkpointed, discard, max_or
from tessera.operators.staging import (
    COUNTER,
    FLAG,
    add_work_columns,
    annotate,
    apply_flag_default,
    dedup_keep_first,
    derive_duration_and_day_part,
    fill_date_dimension,
    fill_visitor_name,
    flag_identity_mismatch,
    flag_invalid_interval,
    identity_matches,
    merge_split_records,
    reorder_split_names,
    requeue,
    retain_quarantine,
    staging_only,
    strip,
)
from tessera.operators.warehouse import (
    FACT_MATCH_KEYS,
    member_visit_summary as summarise_members,
    new_facts,
    peak_occupancy,
    resolve_dimensions,
    top_members_per_gym as rank_members,
    visits_by_gym_month_day_part as report_visits,
    warehouse_rule_counts,
)
from tessera.plans.gym_load import CALENDAR_END, CALENDAR_START, StopRequested, VisitLoad, stop_at
from tessera.session import new_run_dir
from tessera.sources.sinks import read_back, snapshot, table_exists, write_table
from tessera.sources.tables import STAGING_COLUMNS, STAGING_VISITS, Tables


def _filled_calendar(t: Tables) -> DataFrame:
    return fill_date_dimension(t.calendar_days, CALENDAR_START, CALENDAR_END)


# ---------------------------------------------------------------- table upkeep

def date_dimension_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date dimension with every missing day of 2024-2025 appended."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "date_dimension")
    filled = _filled_calendar(t)
    write_table(filled.coalesce(1), f"{run}/calendar")
    return read_back(spark, f"{run}/calendar", filled.schema)


def append_batch(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Append delivered rows to the staging table at ``path`` with its schema and the flag default."""
    typed = apply_flag_default(rows.select([F.col(f.name).cast(f.dataType) for f in STAGING_VISITS.fields]))
    write_table(typed, path, mode="append")


def staging_batch_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches 1 and 2 appended, in that order, to an empty staging table."""
    t = Tables(spark, tables_dir)
    path = f"{new_run_dir(spark, 'staging')}/staging"
    write_table(spark.createDataFrame([], STAGING_VISITS), path)
    staging = t.staging_visits
    for b in (1, 2):
        append_batch(spark, path, staging.where(F.col("batch_no") == b))
    return read_back(spark, path, STAGING_VISITS)


def staging_columns_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows with the pass counter, day part and duration work columns added as NULL."""
    return add_work_columns(Tables(spark, tables_dir).staging_visits)


def staging_snapshot_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table written to a new location and read back unchanged."""
    t = Tables(spark, tables_dir)
    return snapshot(t.staging_visits, f"{new_run_dir(spark, 'snapshot')}/staging")


def fact_key_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate keys continuing the stored fact keys, increasing with arrival."""
    t = Tables(spark, tables_dir)
    start = max_or(t.visit_facts, "visit_id")
    return assign_keys(t.staging_visits.select("v_id"), "v_id", "visit_id", start=start).select("v_id", "visit_id")


def warehouse_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offending rows per declared key, domain and reference rule of staging and warehouse tables."""
    t = Tables(spark, tables_dir)
    return warehouse_rule_counts(t.staging_visits, t.members, t.gyms, t.calendar_days, t.visit_facts)


def staging_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count and exact distinct count of every staging column."""
    from tessera.operators.profile import column_profile
    return column_profile(Tables(spark, tables_dir).staging_visits)


# ---------------------------------------------------------------- single cleansing steps

def visitor_name_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A NULL visitor name becomes the member's ``last first``; other names are untouched."""
    t = Tables(spark, tables_dir)
    return staging_only(strip(fill_visitor_name(annotate(t.staging_visits, members=t.members))))


def visitor_name_reorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names from split-row gyms swapped from ``first last`` to ``last first``."""
    t = Tables(spark, tables_dir)
    return staging_only(strip(reorder_split_names(annotate(t.staging_visits, gyms=t.gyms))))


def split_visit_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split check-in and check-out rows completed from the other half of the same visit."""
    t = Tables(spark, tables_dir)
    return staging_only(strip(merge_split_records(annotate(t.staging_visits, gyms=t.gyms))))


def split_visit_merge_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the split-record merge fills, as (v_id, visit_date, personal_code)."""
    t = Tables(spark, tables_dir)
    merged = merge_split_records(annotate(t.staging_visits, gyms=t.gyms), mark_filled=True)
    return merged.where(F.col("_filled").isNotNull()).select("v_id", "visit_date", "personal_code")


def staging_dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated visit rows removed, keeping the earliest arrival of each."""
    return staging_only(dedup_keep_first(Tables(spark, tables_dir).staging_visits))


def visit_interval_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows missing a time or ending before they start flagged for review."""
    return staging_only(flag_invalid_interval(Tables(spark, tables_dir).staging_visits))


def _derived(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive_duration_and_day_part(flag_invalid_interval(Tables(spark, tables_dir).staging_visits))


def visit_duration_derive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration in whole minutes of the rows left unflagged by the interval check."""
    return _derived(spark, tables_dir).select("v_id", FLAG, "visit_duration")


def visit_day_part_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Morning, Day or Evening of the rows left unflagged by the interval check."""
    return _derived(spark, tables_dir).select("v_id", FLAG, "day_part")


def member_identity_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose personal code does not match the visitor's name flagged for review."""
    t = Tables(spark, tables_dir)
    return staging_only(strip(flag_identity_mismatch(annotate(t.staging_visits, members=t.members))))


def _retained(t: Tables) -> DataFrame:
    flagged = flag_identity_mismatch(annotate(flag_invalid_interval(t.staging_visits), members=t.members))
    return retain_quarantine(strip(flagged))


def quarantine_retain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows still needing review after the interval and identity checks."""
    return staging_only(_retained(Tables(spark, tables_dir)))


def quarantine_requeue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retained rows with one processing pass counted and the flag cleared."""
    return staging_only(requeue(_retained(Tables(spark, tables_dir))), [COUNTER])


def review_queue_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review queue in id order, numbered from 1."""
    queue = staging_only(requeue(_retained(Tables(spark, tables_dir))), [COUNTER])
    numbered = assign_keys(queue, "v_id", "position", start=0)
    return numbered.select("position", *STAGING_COLUMNS, COUNTER).orderBy("position")


# ---------------------------------------------------------------- loading

def visit_dimension_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean visits with member, gym and date surrogate keys in place of natural keys."""
    t = Tables(spark, tables_dir)
    derived = derive_duration_and_day_part(flag_invalid_interval(t.staging_visits))
    return resolve_dimensions(derived, t.members, t.gyms, _filled_calendar(t))


def fact_append_new(spark: SparkSession, tables_dir: str, appended: str | None = None) -> DataFrame:
    """The fact table after appending resolved visits no stored fact equals.

    The fact table is the given one plus the table at ``appended``, by default
    a new location, which takes the new facts.  A second run with the same
    location finds all its visits stored and adds nothing.
    """
    t = Tables(spark, tables_dir)
    path = appended or f"{new_run_dir(spark, 'facts')}/appended"
    columns = ["visit_id", "v_id", *FACT_MATCH_KEYS]
    stored = t.visit_facts.withColumn("v_id", F.lit(None).cast("long")).select(columns)
    if table_exists(spark, path):
        stored = stored.unionByName(spark.read.parquet(path).select(columns))
    new = checkpointed(new_facts(stored, visit_dimension_resolve(spark, tables_dir)).select(columns))
    write_table(new, path, mode="append")
    added = read_back(spark, path, new.schema)
    discard(new)
    return t.visit_facts.withColumn("v_id", F.lit(None).cast("long")).select(columns).unionByName(added)


def gym_visit_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch loaded in order; one row per staging row with where and when it left."""
    return VisitLoad(spark, tables_dir, new_run_dir(spark, "visit_load")).run()


def gym_visit_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch 1 loaded alone from an empty quarantine."""
    return VisitLoad(spark, tables_dir, new_run_dir(spark, "visit_batch")).run(batches=[1])


def gym_visit_load_restart(spark: SparkSession, tables_dir: str, stage: str = "facts", batch: int | None = None) -> DataFrame:
    """The load stopped once mid-batch (after its facts are written, before its marker) and resumed.

    The resumed run reuses the written state and must equal an uninterrupted run.
    """
    state = new_run_dir(spark, "visit_restart")
    staging = Tables(spark, tables_dir).staging_visits
    first = VisitLoad(spark, tables_dir, state)
    order = first.batch_numbers(staging)
    target = batch if batch is not None else order[len(order) // 2]
    first.hook = stop_at(stage, target)
    try:
        first.run(order)
    except StopRequested:
        pass
    return VisitLoad(spark, tables_dir, state).run(order)


def gym_peak_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest moment of each gym and day among the visits that the whole load accepts."""
    load = VisitLoad(spark, tables_dir, new_run_dir(spark, "occupancy"))
    load.run()
    return peak_occupancy(load.loaded_rows(sorted(load.committed())))


def quarantine_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why rows are still held after the whole load: one count per reason, all six present."""
    t = Tables(spark, tables_dir)
    load = VisitLoad(spark, tables_dir, new_run_dir(spark, "visit_reasons"))
    load.run()
    order = load.batch_numbers(t.staging_visits)
    held = annotate(load.held_rows(order), members=t.members, gyms=t.gyms, calendar=load.calendar())
    reasons = {
        "missing_time": F.col("time_in").isNull() | F.col("time_out").isNull(),
        "inverted_time": F.coalesce(F.col("time_in") > F.col("time_out"), F.lit(False)),
        "identity_mismatch": ~identity_matches(),
        "unknown_gym": F.col("_gym_id").isNull(),
        "unknown_date": F.col("visit_date").isNull() | ~F.col("_date_ok"),
    }
    flags = held.select(*[c.alias(n) for n, c in reasons.items()])
    flags = flags.withColumn("other", ~(F.col("missing_time") | F.col("inverted_time") | F.col("identity_mismatch")
                                        | F.col("unknown_gym") | F.col("unknown_date")))
    names = [*reasons, "other"]
    counts = flags.agg(*[F.count_if(F.col(n)).alias(n) for n in names])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(n).alias("reason"), F.col(n).cast("long").alias("rows"))
                                           for n in names])))


# ---------------------------------------------------------------- reports

def visits_by_gym_month_day_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored visits, minutes and average minutes per gym, month and day part."""
    t = Tables(spark, tables_dir)
    return report_visits(t.visit_facts, t.gyms)


def member_visit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: visits, minutes, gyms used, first and last visit date."""
    t = Tables(spark, tables_dir)
    return summarise_members(t.visit_facts, t.members)


def top_members_per_gym(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent members of each gym."""
    return rank_members(Tables(spark, tables_dir).visit_facts)


def visit_distinct_members_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct members per gym and month, from HLL sketches."""
    s = Tables(spark, tables_dir).staging_visits
    grouped = s.select("gym_code", F.year("visit_date").cast("int").alias("year"),
                       F.month("visit_date").cast("int").alias("month"), "personal_code")
    return approx.distinct_estimate(grouped, ["gym_code", "year", "month"], "personal_code", "members_est")


def visit_duration_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile visit duration per gym."""
    f = Tables(spark, tables_dir).visit_facts
    return approx.quantiles(f, "gym_id", "visit_duration", {"p50": 0.5, "p90": 0.9})



# ---------------------------------------------------------------- SQL statements of the results
# DuckDB statements over views named like the input tables, stating what the
# single-step jobs above return.  Tests compare each job with its statement.

_SPLIT_GYMS = "(SELECT gym_code FROM gyms WHERE entry_system = 'split_rows')"
_INTERVAL_FLAGGED = """SELECT * REPLACE (CASE WHEN time_in IS NULL OR time_out IS NULL OR time_in > time_out
    THEN 1 ELSE require_manual_processing END AS require_manual_processing) FROM staging_visits"""
_IDENTITY_OK = """EXISTS (SELECT 1 FROM members m WHERE m.personal_code = s.personal_code
    AND m.last_name = split_part(s.visitor_name, ' ', 1) AND m.first_name = split_part(s.visitor_name, ' ', 2))"""
_CALENDAR_FILLED = """SELECT * FROM calendar_days UNION ALL
SELECT CAST(d AS DATE), CAST(day(d) AS INTEGER), CAST(month(d) AS INTEGER), CAST(year(d) AS INTEGER),
       rpad(strftime(d, '%A'), 9, ' '), rpad(strftime(d, '%B'), 9, ' ')
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT date_key FROM calendar_days)"""
_DERIVED = f"""WITH f AS ({_INTERVAL_FLAGGED})
SELECT *, CASE WHEN require_manual_processing = 0 THEN CAST((time_out - time_in + 30) // 60 AS INTEGER) END AS visit_duration,
       CASE WHEN require_manual_processing <> 0 OR require_manual_processing IS NULL THEN NULL
            WHEN time_in <= 36000 THEN 'Morning' WHEN time_in BETWEEN 36060 AND 61200 THEN 'Day' ELSE 'Evening' END AS day_part
FROM f"""
_RETAINED = f"""WITH f AS ({_INTERVAL_FLAGGED})
SELECT s.* REPLACE (CASE WHEN {_IDENTITY_OK} THEN s.require_manual_processing ELSE 1 END AS require_manual_processing)
FROM f s"""
_SPLIT_MERGED = f"""SELECT s.* REPLACE (
  CASE WHEN s.gym_code IN {_SPLIT_GYMS} AND s.time_out IS NULL AND s.time_in IS NOT NULL
       THEN COALESCE((SELECT min(d.time_out) FROM staging_visits d WHERE d.personal_code = s.personal_code
            AND d.visit_date = s.visit_date AND d.visitor_name = s.visitor_name AND d.time_out >= s.time_in), s.time_out)
       ELSE s.time_out END AS time_out,
  CASE WHEN s.gym_code IN {_SPLIT_GYMS} AND s.time_in IS NULL AND s.time_out IS NOT NULL
       THEN COALESCE((SELECT max(d.time_in) FROM staging_visits d WHERE d.personal_code = s.personal_code
            AND d.visit_date = s.visit_date AND d.visitor_name = s.visitor_name AND d.time_in <= s.time_out), s.time_in)
       ELSE s.time_in END AS time_in)
FROM staging_visits s"""
_RESOLVED = f"""WITH d AS ({_DERIVED}), cal AS ({_CALENDAR_FILLED})
SELECT d.v_id, g.gym_id, m.member_id, d.visit_date AS visit_date_key, d.visit_duration, d.day_part
FROM d JOIN members m ON m.personal_code = d.personal_code JOIN gyms g ON g.gym_code = d.gym_code
JOIN cal ON cal.date_key = d.visit_date WHERE d.require_manual_processing = 0"""

STAGING_WITH_WORK_COLUMNS_SQL = """SELECT *, CAST(NULL AS INTEGER) AS times_processed_automatically,
CAST(NULL AS VARCHAR) AS day_part, CAST(NULL AS INTEGER) AS visit_duration FROM staging_visits"""

EARLIEST_ARRIVAL_PER_VISIT_SQL = """SELECT * FROM staging_visits WHERE v_id IN (SELECT min(v_id) FROM staging_visits
GROUP BY personal_code, visit_date, gym_code, visitor_name, time_in, time_out)"""

INTERVAL_FLAGGED_SQL = _INTERVAL_FLAGGED

VISIT_DURATION_SQL = f"SELECT v_id, require_manual_processing, visit_duration FROM ({_DERIVED})"

VISIT_DAY_PART_SQL = f"SELECT v_id, require_manual_processing, day_part FROM ({_DERIVED})"

NAME_FILLED_FROM_MEMBERS_SQL = """SELECT s.* REPLACE (COALESCE(s.visitor_name, m.last_name || ' ' || m.first_name) AS visitor_name)
FROM staging_visits s LEFT JOIN members m ON m.personal_code = s.personal_code"""

SPLIT_NAMES_REORDERED_SQL = f"""SELECT * REPLACE (CASE WHEN gym_code IN {_SPLIT_GYMS} AND visitor_name LIKE '% %'
    THEN split_part(visitor_name, ' ', 2) || ' ' || split_part(visitor_name, ' ', 1) ELSE visitor_name END AS visitor_name)
FROM staging_visits"""

IDENTITY_FLAGGED_SQL = f"""SELECT s.* REPLACE (CASE WHEN {_IDENTITY_OK} THEN s.require_manual_processing ELSE 1 END
    AS require_manual_processing) FROM staging_visits s"""

REVIEW_ROWS_SQL = f"SELECT * FROM ({_RETAINED}) WHERE require_manual_processing IS DISTINCT FROM 0"

REQUEUED_REVIEW_ROWS_SQL = f"""SELECT * REPLACE (0 AS require_manual_processing), 1 AS times_processed_automatically
FROM ({REVIEW_ROWS_SQL})"""

REVIEW_QUEUE_BY_ID_SQL = f"""SELECT row_number() OVER (ORDER BY v_id) AS position, *
FROM ({REQUEUED_REVIEW_ROWS_SQL}) ORDER BY position"""

SPLIT_ROWS_MERGED_SQL = _SPLIT_MERGED

SPLIT_ROWS_FILLED_SQL = f"""SELECT s.v_id, s.visit_date, s.personal_code FROM staging_visits s JOIN ({_SPLIT_MERGED}) m USING (v_id)
WHERE m.time_in IS DISTINCT FROM s.time_in OR m.time_out IS DISTINCT FROM s.time_out"""

CALENDAR_FILLED_SQL = _CALENDAR_FILLED

FACT_KEYS_CONTINUED_SQL = """SELECT v_id, (SELECT max(visit_id) FROM visit_facts) + row_number() OVER (ORDER BY v_id) AS visit_id
FROM staging_visits"""

RESOLVED_VISITS_SQL = _RESOLVED

FACTS_AFTER_APPEND_SQL = f"""WITH c AS ({_RESOLVED}),
n AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM visit_facts f WHERE f.gym_id = c.gym_id AND f.member_id = c.member_id
      AND f.visit_date_key = c.visit_date_key AND f.visit_duration = c.visit_duration AND f.day_part = c.day_part))
SELECT visit_id, CAST(NULL AS BIGINT) AS v_id, gym_id, member_id, visit_date_key, visit_duration, day_part FROM visit_facts
UNION ALL
SELECT (SELECT max(visit_id) FROM visit_facts) + row_number() OVER (ORDER BY v_id), v_id, gym_id, member_id, visit_date_key,
       visit_duration, day_part FROM n"""

WAREHOUSE_RULE_COUNTS_SQL = """
SELECT 'staging_v_id_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM staging_visits s
  WHERE v_id IS NULL OR v_id IN (SELECT v_id FROM staging_visits GROUP BY v_id HAVING count(*) > 1)
UNION ALL SELECT 'staging_gym_fk', count(*) FROM staging_visits WHERE gym_code IS NOT NULL AND gym_code NOT IN (SELECT gym_code FROM gyms)
UNION ALL SELECT 'staging_member_fk', count(*) FROM staging_visits WHERE personal_code IS NOT NULL
  AND personal_code NOT IN (SELECT personal_code FROM members)
UNION ALL SELECT 'staging_date_not_null', count(*) FROM staging_visits WHERE visit_date IS NULL
UNION ALL SELECT 'staging_flag_domain', count(*) FROM staging_visits WHERE require_manual_processing NOT IN (0, 1)
UNION ALL SELECT 'staging_time_domain', count(*) FROM staging_visits
  WHERE time_in NOT BETWEEN 0 AND 86399 OR time_out NOT BETWEEN 0 AND 86399
UNION ALL SELECT 'member_code_unique', count(*) FROM members
  WHERE personal_code IN (SELECT personal_code FROM members GROUP BY personal_code HAVING count(*) > 1)
UNION ALL SELECT 'fact_day_part_enum', count(*) FROM visit_facts WHERE day_part IS NULL OR day_part NOT IN ('Morning', 'Day', 'Evening')
UNION ALL SELECT 'fact_date_fk', count(*) FROM visit_facts WHERE visit_date_key NOT IN (SELECT date_key FROM calendar_days)
UNION ALL SELECT 'fact_member_fk', count(*) FROM visit_facts WHERE member_id NOT IN (SELECT member_id FROM members)
UNION ALL SELECT 'fact_gym_fk', count(*) FROM visit_facts WHERE gym_id NOT IN (SELECT gym_id FROM gyms)"""

STAGING_COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count FROM staging_visits"
    for c in STAGING_COLUMNS)

VISITS_BY_GYM_MONTH_DAY_PART_SQL = """SELECT g.gym_code, CAST(year(f.visit_date_key) AS INTEGER) AS year,
CAST(month(f.visit_date_key) AS INTEGER) AS month, f.day_part, count(*) AS visits,
CAST(sum(f.visit_duration) AS BIGINT) AS total_minutes, sum(f.visit_duration) / count(*) AS avg_minutes
FROM visit_facts f JOIN gyms g ON g.gym_id = f.gym_id GROUP BY 1, 2, 3, 4"""

MEMBER_VISIT_SUMMARY_SQL = """SELECT f.member_id, m.personal_code, count(*) AS visits, CAST(sum(visit_duration) AS BIGINT) AS total_minutes,
count(DISTINCT gym_id) AS distinct_gyms, min(visit_date_key) AS first_visit, max(visit_date_key) AS last_visit
FROM visit_facts f LEFT JOIN members m ON m.member_id = f.member_id GROUP BY f.member_id, m.personal_code"""

TOP_MEMBERS_PER_GYM_SQL = """SELECT gym_id, CAST(rank AS INTEGER) AS rank, member_id, visits FROM (
  SELECT gym_id, member_id, count(*) AS visits,
         row_number() OVER (PARTITION BY gym_id ORDER BY count(*) DESC, member_id) AS rank
  FROM visit_facts GROUP BY gym_id, member_id) WHERE rank <= 3"""

STAGING_FIRST_TWO_BATCHES_SQL = """SELECT * REPLACE (COALESCE(require_manual_processing, 0) AS require_manual_processing)
FROM staging_visits WHERE batch_no IN (1, 2)"""

STAGING_UNCHANGED_SQL = "SELECT * FROM staging_visits"


# ---------------------------------------------------------------- streaming

def visit_stream_gym_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and member counts per gym and day, kept by a stream over the staging feed."""
    from tessera.streaming.jobs import gym_day_counts
    return gym_day_counts(spark, tables_dir, new_run_dir(spark, "gym_day_stream"))


def gym_visit_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental load run as a stream over the staging feed."""
    from tessera.streaming.jobs import visit_load_stream
    return visit_load_stream(spark, tables_dir, tables_dir, new_run_dir(spark, "visit_stream"))


GYM_DAY_ROW_AND_MEMBER_COUNTS_SQL = """SELECT gym_code, visit_date, count(*) AS rows, count(DISTINCT personal_code) AS members
FROM staging_visits WHERE gym_code IS NOT NULL AND visit_date IS NOT NULL GROUP BY gym_code, visit_date"""


# ---------------------------------------------------------------- learning

def manual_review_predictor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staging row, whether the load left it held for review and the probability predicted on arrival.

    The labels come from a full incremental load; the model sees only what is
    known when the row arrives.  One row in five (by id hash) is held out.
    """
    from tessera.operators.learning import review_predictions
    t = Tables(spark, tables_dir)
    load = VisitLoad(spark, tables_dir, new_run_dir(spark, "review_labels"))
    outcomes = checkpointed(load.run())
    return review_predictions(t.staging_visits, t.members, t.gyms, load.calendar(), outcomes)


# ---------------------------------------------------------------- delivery monitoring

LATE_DELIVERY_DAYS = 7


def staging_delivery_lag(spark: SparkSession, tables_dir: str, late_after_days: int = LATE_DELIVERY_DAYS) -> DataFrame:
    """Per delivery batch and gym code: rows delivered, rows arriving more than ``late_after_days``
    days after their visit, and the longest lag in days.

    Late check-outs complete held check-ins only if they arrive at all, so a
    gym whose lag grows is where the review queue will grow.  One aggregate,
    combined map-side.
    """
    s = Tables(spark, tables_dir).staging_visits
    lag = F.datediff(F.to_date("loaded_at"), F.col("visit_date"))
    return s.groupBy("batch_no", "gym_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > late_after_days).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


DELIVERY_LAG_PER_BATCH_AND_GYM_SQL = f"""SELECT batch_no, gym_code, count(*) AS rows,
count(*) FILTER (WHERE date_diff('day', visit_date, CAST(loaded_at AS DATE)) > {LATE_DELIVERY_DAYS}) AS late_rows,
CAST(max(date_diff('day', visit_date, CAST(loaded_at AS DATE))) AS INTEGER) AS max_lag_days
FROM staging_visits GROUP BY batch_no, gym_code"""
