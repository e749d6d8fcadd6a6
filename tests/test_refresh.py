"""Source folders that change during a session, and feeds with nothing to rate."""

import os

from pitwall import jobs
from pitwall.operators.replay import rating_replay, replay_inputs, replay_period_loop
from pitwall.sources.tables import SCHEMAS
from tests.builders import ledger_dict, snapshot


def _write(tables, folder):
    for name in SCHEMAS:
        getattr(tables, name).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_reports_follow_a_refreshed_folder(spark, tmp_path):
    folder = str(tmp_path / "feed")
    _write(snapshot(spark, [["a/X:1", "b/Y:2"]]), folder)
    assert jobs.rating_replay(spark, folder).count() == 4
    _write(snapshot(spark, [["a/X:1", "b/Y:2"], ["a/X:2", "b/Y:1"]]), folder)
    assert jobs.rating_replay(spark, folder).count() == 8
    assert jobs.competitor_peaks(spark, folder).count() == 2


def test_nothing_to_rate_gives_the_same_rows_by_either_route(spark):
    for rounds in ([["a/X:1*", "b/Y:2*"]], [[]]):
        t = snapshot(spark, rounds)
        looped = ledger_dict(replay_period_loop(spark, *replay_inputs(t)))
        assert looped == ledger_dict(rating_replay(spark, t))


def test_a_clean_feed_has_no_quarantined_rows(spark, tmp_path):
    folder = str(tmp_path / "clean")
    _write(snapshot(spark, [["a/X:1", "b/Y:2"]]), folder)
    assert jobs.result_quarantine(spark, folder).count() == 0
