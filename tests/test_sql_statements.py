"""Jobs whose result SQL can state equal their DuckDB statements, on regular and odd tables."""

import os

import pytest

from knightwatch.operators.live import (
    DEDUPE_PREDICTION_REQUESTS_SQL, ENRICH_LIVE_EVALS_SQL, FEATURED_GAME_FEED_SQL, LIVE_FEATURES_SQL, LIVE_REJECTS_SQL, MOVE_KEYS_SQL,
    LIVE_SESSION_SUMMARY_SQL, NUMBER_LIVE_MOVES_SQL,
)
from knightwatch.operators.selection import ELIGIBLE_GAMES_SQL, QUOTA_SAMPLE_SQL
from knightwatch.plans import archive_jobs, live_jobs
from knightwatch.sources.archives import ARCHIVE_MANIFEST_SQL, GAME_HEADERS_CLEAN_SQL, GAME_IDENTITY_SQL
from knightwatch.sources.live import FEATURED_GAMES_SQL, LIVE_EVENTS_SQL
from knightwatch.sources.responses import CLOUD_EVALS_SQL, ENGINE_EVALS_SQL
from knightwatch.operators.live import CURRENT_GAME_STATE_SQL
from knightwatch.operators.live import GAME_METADATA_SQL
from knightwatch.functions.display import CLASSIFY_EVALS_SQL
from knightwatch.sources.responses import ENGINE_EVALS_DASHBOARD_SQL
from knightwatch.operators.live import CHANGED_POSITIONS_SQL
from knightwatch.plans.live_jobs import CLASSIFY_TIME_PRESSURE_SQL, HEURISTIC_PROBABILITIES_SQL
from sqlcheck import assert_same_rows

CASES = [
    (archive_jobs.archive_manifest, ARCHIVE_MANIFEST_SQL),
    (archive_jobs.game_headers_clean, GAME_HEADERS_CLEAN_SQL),
    (archive_jobs.game_identity, GAME_IDENTITY_SQL),
    (live_jobs.live_events_parse, LIVE_EVENTS_SQL),
    (live_jobs.number_live_moves, NUMBER_LIVE_MOVES_SQL),
    (live_jobs.live_session_summary, LIVE_SESSION_SUMMARY_SQL),
    (live_jobs.featured_games, FEATURED_GAMES_SQL),
    (archive_jobs.eligible_games, ELIGIBLE_GAMES_SQL),
    (archive_jobs.quota_sample, QUOTA_SAMPLE_SQL),
    (archive_jobs.engine_evals_table, ENGINE_EVALS_SQL),
    (archive_jobs.cloud_evals_table, CLOUD_EVALS_SQL),
    (live_jobs.changed_positions, CHANGED_POSITIONS_SQL),
    (live_jobs.classify_time_pressure, CLASSIFY_TIME_PRESSURE_SQL),
    (live_jobs.heuristic_probabilities, HEURISTIC_PROBABILITIES_SQL),
    (live_jobs.current_game_state, CURRENT_GAME_STATE_SQL),
    (live_jobs.game_metadata, GAME_METADATA_SQL),
    (live_jobs.classify_evals, CLASSIFY_EVALS_SQL),
    (archive_jobs.engine_evals_dashboard, ENGINE_EVALS_DASHBOARD_SQL),
    (live_jobs.move_keys, MOVE_KEYS_SQL),
    (live_jobs.enrich_live_evals, ENRICH_LIVE_EVALS_SQL),
    (live_jobs.live_features, LIVE_FEATURES_SQL),
    (live_jobs.live_rejects, LIVE_REJECTS_SQL),
    (live_jobs.dedupe_prediction_requests, DEDUPE_PREDICTION_REQUESTS_SQL),
    (live_jobs.featured_game_feed, FEATURED_GAME_FEED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_statement(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(job(spark, data_dir), data_dir, sql)
