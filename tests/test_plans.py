"""Physical plans: no Cartesian products, no Python in reports, pushed-down scans."""

import contextlib
import io
import re

import pytest

from pitwall import jobs

REPORTS = [
    "competitor_peaks", "team_history", "competitor_season_standings", "team_stint_history",
    "contest_competitor_sheet", "competitor_season_summary", "rating_bounds", "rating_step",
    "attach_priors", "head_to_head_totals", "result_quarantine", "unrated_entries", "completed_contests",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.fixture(scope="module")
def warm(spark, sf_small):
    jobs.rating_replay(spark, sf_small).count()
    return sf_small


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_stay_in_the_jvm_without_cartesian_products(spark, warm, name):
    plan = plan_text(getattr(jobs, name)(spark, warm))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "Python", "Pandas"):
        assert forbidden not in plan, forbidden


def test_pair_expansion_is_an_equi_join_on_contest(spark, warm):
    plan = plan_text(jobs.head_to_head_pairs(spark, warm))
    assert "SortMergeJoin [league_id" in plan or "BroadcastHashJoin [league_id" in plan
    assert "NOT (competitor_id" in plan


def test_records_count_two_competitors_once(spark, warm):
    for job in (jobs.head_to_head_totals, jobs.teammate_head_to_head):
        assert re.search(r"\(competitor_id#\w+ < \w+_id#\w+\)", plan_text(job(spark, warm)))


def test_results_scan_prunes_columns_and_pushes_filters(spark, warm):
    plan = plan_text(jobs.head_to_head_pairs(spark, warm))
    assert "ReadSchema: struct<contest_id:bigint,competitor_id:string,team_id:string,position:int,shared:boolean>" in plan
    assert "PushedFilters: [IsNotNull(shared), Not(EqualTo(shared,true))" in plan


def test_replay_runs_python_once_per_league_group(spark, warm):
    from pitwall.operators.replay import replay_by_league, replay_inputs
    from pitwall.sources.tables import load_tables

    plan = plan_text(replay_by_league(*replay_inputs(load_tables(spark, warm))))
    assert plan.count("MapInPandas") == 1  # a stream of periods, not whole leagues
    assert "CartesianProduct" not in plan
