"""Streaming jobs fed with folders and single files, in any order and with stops, must reach the batch results."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from oracle import duck, rows_of_spark, rows_of_sql
from test_visit_load import YEAR_2025, outcomes, seed_tables
from tessera.operators import movelog
from tessera.operators import documents as D
from tessera.plans import social, visits
from tessera.plans.gym_load import VisitLoad
from tessera.session import new_run_dir
from tessera.sources.tables import STAGING_VISITS, read_table
from tessera.streaming import common, jobs


def deal_out(tables_dir: str, name: str, out_dir: str, parts: int, folder: bool, repeat: bool = False) -> str:
    """Write table ``name`` round-robin into several files, as one table folder or as tables ``<name>-<i>.parquet``."""
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
    if repeat:
        table = pa.concat_tables([table, table.slice(0, 50)])
    place = os.path.join(out_dir, f"{name}.parquet") if folder else out_dir
    os.makedirs(place)
    rows = list(range(table.num_rows))
    for i in range(parts):
        file = f"part-{i:05d}.snappy.parquet" if folder else f"{name}-{i:03d}.parquet"
        pq.write_table(table.take(pa.array(rows[i::parts])), os.path.join(place, file))
    return out_dir


def batch_result(spark, job, tables_dir):
    if job is jobs.move_audit_stream:
        return rows_of_spark(movelog.audit(read_table(spark, tables_dir, "move_attempts"))[0])
    if job is jobs.hotel_upsert_stream:
        return rows_of_spark(D.flatten(D.latest_per_oid(D.parse_lines(read_table(spark, tables_dir, "hotel_docs"))[0])))
    sql = social.LIKES_PER_PHOTO_AND_DAY_SQL if job is jobs.like_counts_stream else visits.GYM_DAY_ROW_AND_MEMBER_COUNTS_SQL
    return rows_of_sql(duck(tables_dir), sql)


JOBS = [(jobs.move_audit_stream, "move_attempts", "verdicts"), (jobs.hotel_upsert_stream, "hotel_docs", "documents"),
        (jobs.like_counts_stream, "social_edges", "updates"), (jobs.gym_day_counts, "staging_visits", "updates")]


@pytest.mark.parametrize("job, table, state", JOBS)
def test_stream_equals_batch_on_a_folder_and_after_a_stop(spark, tmp_path, monkeypatch, job, table, state):
    tables = data_dir("sf0.001")
    source = deal_out(tables, table, str(tmp_path / "source"), 3, folder=True, repeat=job is jobs.move_audit_stream)
    folder = new_run_dir(spark, "t")
    write, stopped = common.write_epoch, []

    def write_then_stop(batch, root, epoch):
        write(batch, root, epoch)
        if root.endswith(state) and epoch == 1 and not stopped:
            stopped.append(epoch)
            raise RuntimeError("stopped between the state write and the commit")

    for module in (common, jobs):
        monkeypatch.setattr(module, "write_epoch", write_then_stop)
    with pytest.raises(Exception, match="stopped between"):
        job(spark, source, folder, files_per_trigger=1)
    want = batch_result(spark, job, tables)
    assert stopped and rows_of_spark(job(spark, source, folder, files_per_trigger=1)) == want
    # Running again on the same state finds nothing new.
    assert rows_of_spark(job(spark, source, folder, files_per_trigger=1)) == want


def test_visits_load_batch_by_batch_and_late_rows_hold_up_nothing(spark, tmp_path, monkeypatch):
    """Two batches in two files each; the first is loaded when the second begins, also after a stop."""
    seeded = seed_tables(spark, str(tmp_path / "seed"))
    staged = pq.read_table(os.path.join(seeded, "staging_visits.parquet")).sort_by("v_id")
    source, state = tmp_path / "feed", new_run_dir(spark, "t")
    source.mkdir()

    def deliver(name: str, rows: pa.Table) -> None:
        pq.write_table(rows, source / f"staging_visits-{name}.parquet")
        at = 1_700_000_000 + len(os.listdir(source))
        os.utime(source / f"staging_visits-{name}.parquet", (at, at))

    for name, first, last in (("a", 0, 7), ("b", 7, 13), ("c", 13, 14), ("d", 14, 16)):
        deliver(name, staged.slice(first, last - first))
    load = lambda: outcomes(jobs.visit_load_stream(spark, seeded, str(source), state, calendar_range=YEAR_2025, files_per_trigger=1))
    want = outcomes(VisitLoad(spark, seeded, new_run_dir(spark, "t"), calendar_range=YEAR_2025).run([1, 2]))

    loaded_at, run_batch = [], VisitLoad.run_batch

    def noted(self, batch, *rest):
        loaded_at.append((batch, jobs.read_epochs(spark, f"{state}/arrivals", STAGING_VISITS).select("epoch").distinct().count()))
        result = run_batch(self, batch, *rest)
        if len(loaded_at) == 1:
            raise RuntimeError("stopped after the load and before the micro-batch was done")
        return result

    monkeypatch.setattr(VisitLoad, "run_batch", noted)
    with pytest.raises(Exception, match="stopped after the load"):
        load()
    assert load() == want
    # Batch 1 was loaded with the third file, batch 2 when all four were in.
    assert loaded_at == [(1, 3), (2, 4)]
    assert load() == want and len(loaded_at) == 2

    third = staged.slice(13, 1)
    third = third.set_column(0, "v_id", pa.array([50])).set_column(1, "batch_no", pa.array([3], pa.int32()))
    deliver("late", staged.slice(0, 1))
    deliver("next", third)
    after = load()
    assert set(after) == set(want) | {50} and loaded_at[-1][0] == 3
    late = jobs.read_epochs(spark, f"{state}/late", STAGING_VISITS)
    assert [r.v_id for r in late.collect()] == [1]
