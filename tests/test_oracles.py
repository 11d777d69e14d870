"""Every job that SQL can state is compared with its DuckDB statement over the same tables."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from oracle import diff, duck
from tessera.plans import social, visits

CASES = [
    (visits.staging_columns_add, visits.STAGING_WITH_WORK_COLUMNS_SQL),
    (visits.staging_dedup_first, visits.EARLIEST_ARRIVAL_PER_VISIT_SQL),
    (visits.visit_interval_flag, visits.INTERVAL_FLAGGED_SQL),
    (visits.visit_duration_derive, visits.VISIT_DURATION_SQL),
    (visits.visit_day_part_classify, visits.VISIT_DAY_PART_SQL),
    (visits.visitor_name_fill, visits.NAME_FILLED_FROM_MEMBERS_SQL),
    (visits.visitor_name_reorder, visits.SPLIT_NAMES_REORDERED_SQL),
    (visits.member_identity_flag, visits.IDENTITY_FLAGGED_SQL),
    (visits.quarantine_retain, visits.REVIEW_ROWS_SQL),
    (visits.quarantine_requeue, visits.REQUEUED_REVIEW_ROWS_SQL),
    (visits.review_queue_listing, visits.REVIEW_QUEUE_BY_ID_SQL),
    (visits.split_visit_merge, visits.SPLIT_ROWS_MERGED_SQL),
    (visits.split_visit_merge_audit, visits.SPLIT_ROWS_FILLED_SQL),
    (visits.date_dimension_fill, visits.CALENDAR_FILLED_SQL),
    (visits.fact_key_assign, visits.FACT_KEYS_CONTINUED_SQL),
    (visits.visit_dimension_resolve, visits.RESOLVED_VISITS_SQL),
    (visits.fact_append_new, visits.FACTS_AFTER_APPEND_SQL),
    (visits.warehouse_constraint_check, visits.WAREHOUSE_RULE_COUNTS_SQL),
    (visits.staging_quality_profile, visits.STAGING_COLUMN_PROFILE_SQL),
    (visits.visits_by_gym_month_day_part, visits.VISITS_BY_GYM_MONTH_DAY_PART_SQL),
    (visits.member_visit_summary, visits.MEMBER_VISIT_SUMMARY_SQL),
    (visits.top_members_per_gym, visits.TOP_MEMBERS_PER_GYM_SQL),
    (visits.staging_batch_append, visits.STAGING_FIRST_TWO_BATCHES_SQL),
    (visits.staging_snapshot_write, visits.STAGING_UNCHANGED_SQL),
    (visits.staging_delivery_lag, visits.DELIVERY_LAG_PER_BATCH_AND_GYM_SQL),
    (social.social_graph_load, social.EDGE_LOAD_STATUS_SQL),
    (social.missing_node_create, social.NODES_WITH_FOLLOW_PLACEHOLDERS_SQL),
    (social.comment_text_set, social.EDGES_WITH_COMMENT_SET_SQL),
    (social.follows_delete_for_user, social.EDGES_WITHOUT_USER_FOLLOWS_SQL),
    (social.followed_photos, social.FOLLOWED_PHOTO_PATHS_SQL),
    (social.photo_likes_for_user, social.LIKES_RECEIVED_SQL),
    (social.follow_recs_co_followers, social.CO_FOLLOWER_RECS_SQL),
    (social.follow_recs_via_peers, social.PEER_FOLLOW_RECS_SQL),
    (social.follow_recs_ranked, social.RANKED_CO_FOLLOWER_RECS_SQL),
    (social.follow_reach_within_hops, social.REACH_WITHIN_THREE_HOPS_SQL),
    (social.user_activity_summary, social.USER_ACTIVITY_SQL),
    (social.graph_integrity_check, social.GRAPH_RULE_COUNTS_SQL),
    (social.mutual_follow_pairs, social.MUTUAL_FOLLOW_PAIRS_SQL),
    (social.follow_triangle_count, social.TRIANGLES_PER_USER_SQL),
    (social.top_liked_photos, social.TOP_TEN_LIKED_PHOTOS_SQL),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    tables = data_dir(folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    n_spark, n_sql, bad = diff(job(spark, tables), duck(tables), sql)
    assert not bad, f"{n_spark} vs {n_sql} rows; differing rows: {bad}"
    assert n_spark == n_sql
