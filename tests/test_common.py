"""Writers, surrogate keys, approximations and plan shape."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import rows_of_spark
from tessera.operators import documents
from tessera.operators.common import assign_keys
from tessera.operators.staging import annotate
from tessera.plans import games, hotels, social, visits
from tessera.session import new_run_dir
from tessera.sources.sinks import UnsafeWriteError, snapshot, write_table


def test_write_refuses_own_input(spark):
    path = new_run_dir(spark, "t") + "/table"
    spark.range(10).write.parquet(path)
    df = spark.read.parquet(path)
    with pytest.raises(UnsafeWriteError):
        write_table(df.withColumn("x", F.lit(1)), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 10
    copy = snapshot(df, new_run_dir(spark, "t") + "/copy")
    assert sorted(r.id for r in copy.collect()) == list(range(10))


@pytest.mark.parametrize("written", ["{0}", "file:{0}", "{0}/", "{0}/part=1", "{1}"])
def test_paths_that_overlap_the_input_are_refused(spark, tmp_path, monkeypatch, written):
    table = tmp_path / "my tables" / "t"
    spark.range(3).write.parquet(str(table))
    monkeypatch.chdir(tmp_path)
    df = spark.read.parquet(str(table))
    with pytest.raises(UnsafeWriteError):
        write_table(df, written.format(table, table.parent), mode="overwrite")
    assert spark.read.parquet(str(table)).count() == 3
    write_table(df, f"{table}-2")


def test_rewritten_documents_never_replace_their_export(spark, small, tmp_path):
    export = f"{small}/hotel_docs.parquet"
    with pytest.raises(UnsafeWriteError):
        hotels.hotel_docs_rewrite(spark, small, export=export)
    rewritten = hotels.hotel_docs_rewrite(spark, small, export=str(tmp_path / "out"))
    lines = spark.read.text(str(tmp_path / "out")).withColumnRenamed("value", "body")
    again, bad = documents.parse_lines(lines.select(F.lit(1).cast("long").alias("line_no"), "body", F.lit(None).cast("timestamp_ntz").alias("exported_at")))
    assert bad.isEmpty()
    assert rows_of_spark(documents.flatten(again, keep_line_no=False)) == rows_of_spark(rewritten)
    assert rewritten.where(f"guest_name = '{hotels.DEFAULT_GUEST}' AND made_reservation = 'yes'").isEmpty()


def test_assign_keys_dense_and_ordered(spark):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "k").repartition(13)
    keyed, n = assign_keys(df, "k", "key", start=100, partitions=6, with_count=True)
    rows = sorted((r.k, r.key) for r in keyed.collect())
    assert n == len(rows) == 715
    assert [key for _, key in rows] == list(range(101, 101 + n))


def exact_counts(sql: str, folder: str) -> dict:
    con = duckdb.connect()
    for t in ("staging_visits", "social_edges", "visit_facts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return {tuple(r[:-1]): r[-1] for r in con.execute(sql).fetchall()}


@pytest.mark.parametrize("job,sql", [
    (visits.visit_distinct_members_approx,
     "SELECT gym_code, year(visit_date), month(visit_date), count(DISTINCT personal_code) FROM staging_visits GROUP BY 1, 2, 3"),
    (social.follower_count_approx,
     "SELECT dst, count(DISTINCT src) FROM social_edges WHERE rel_type = 'FOLLOWS' GROUP BY 1"),
])
def test_distinct_estimates_within_bounds(spark, job, sql):
    folder = data_dir("sf0.01")
    exact = exact_counts(sql, folder)
    got = {tuple(r[:-1]): r[-1] for r in job(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        if e < 100:
            assert got[k] == e
        else:
            assert abs(got[k] - e) <= 0.05 * e


def test_quantiles_are_exact_ranks_for_small_gyms(spark):
    folder = data_dir("sf0.01")
    got = {r.gym_id: (r.p50, r.p90) for r in visits.visit_duration_quantiles_approx(spark, folder).collect()}
    durations: dict = {}
    for g, d in duckdb.sql(f"SELECT gym_id, visit_duration FROM '{folder}/visit_facts.parquet'").fetchall():
        durations.setdefault(g, []).append(d)
    for g, ds in durations.items():
        ds.sort()
        n = len(ds)
        for p, v in zip((0.5, 0.9), got[g]):
            lo = sum(1 for x in ds if x < v) + 1
            hi = sum(1 for x in ds if x <= v)
            rank = max(1, -(-int(p * n * 1000) // 1000))
            assert lo - 0.01 * n <= rank <= hi + 0.01 * n


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [visits.staging_dedup_first, visits.member_identity_flag, visits.split_visit_merge,
                                 social.followed_photos, social.user_activity_summary, hotels.booking_validation,
                                 hotels.room_double_booking_check, games.verdict_summary])
def test_plans_stay_in_the_jvm_without_products(spark, job):
    plan = physical(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filters_and_columns_reach_the_scan(spark):
    df = visits.visits_by_gym_month_day_part(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<gym_id:bigint,visit_date_key:date,visit_duration:int,day_part:string>" in plan
    rows = (spark.read.parquet(f"{data_dir('sf0.001')}/staging_visits.parquet").where(F.col("batch_no") == 3)
            .select("v_id"))
    assert "PushedFilters: [IsNotNull(batch_no), EqualTo(batch_no,3)]" in physical(rows)


@pytest.mark.parametrize("parts", [1, 17])
def test_results_do_not_depend_on_partitioning(spark, parts):
    from oracle import rows_of_spark
    from tessera.operators import movelog
    from tessera.operators.staging import annotate, dedup_keep_first, merge_split_records, strip
    from tessera.sources.tables import read_table

    folder = data_dir("sf0.001")
    staging = read_table(spark, folder, "staging_visits")
    gyms = read_table(spark, folder, "gyms")
    moves = read_table(spark, folder, "move_attempts")

    def merged(df):
        return strip(merge_split_records(annotate(df, gyms=gyms)))
    assert rows_of_spark(merged(staging.repartition(parts))) == rows_of_spark(merged(staging))
    assert rows_of_spark(dedup_keep_first(staging.repartition(parts))) == rows_of_spark(dedup_keep_first(staging))
    assert (rows_of_spark(movelog.audit(moves.repartition(parts))[0])
            == rows_of_spark(movelog.audit(moves)[0]))


def test_hot_key_steps_combine_map_side(spark):
    from tessera.operators.movelog import distinct_attempts
    from tessera.operators.staging import dedup_keep_first
    from tessera.sources.tables import read_table

    folder = data_dir("sf0.001")
    dedup = physical(dedup_keep_first(read_table(spark, folder, "staging_visits")))
    assert "partial_min(v_id" in dedup and "Window" not in dedup
    attempts = distinct_attempts(read_table(spark, folder, "move_attempts"))
    first_accepted = attempts.groupBy("game_id").agg(F.min_by(F.struct("seq", "cell"), F.col("seq")))
    assert "partial_min_by" in physical(first_accepted)


def test_hot_key_joins_are_split(spark):
    """With half of the visits on one code and no broadcasts, the member lookup runs as a split join."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        members = spark.range(2000).selectExpr("id AS member_id", "concat('P', id) AS personal_code", "'L' AS last_name", "'F' AS first_name")
        visits = spark.range(0, 40_000, 1, 8).selectExpr("id AS v_id", "CASE WHEN id % 2 = 0 THEN 'P1' ELSE concat('P', id % 2000) END AS personal_code",
                                                         "sha2(cast(id AS string), 256) AS visitor_name")
        joined = annotate(visits, members=members)
        assert len(joined.collect()) == 40_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_few_rows_get_keys_in_few_files(spark, tmp_tables):
    keyed = assign_keys(spark.range(100, 0, -1, 8).select("id"), "id", "key")
    assert [r.key for r in keyed.orderBy("id").collect()] == list(range(1, 101))
    assert len(keyed.inputFiles()) < 8
