"""Ready-to-run jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the five source tables as ``<table>.parquet``. Jobs that
need ratings read the committed ledgers of that folder, which are replayed
once per session and configuration (see ``replayed_ledgers``). Jobs that write
tables put them under a fresh folder inside ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import DEFAULT, RatingConfig
from pitwall.operators import equilibrium, pairwise, prepare
from pitwall.operators.replay import commit_ledgers, rating_replay as replay_ledgers
from pitwall.operators.stored_ratings import rating_store, replayed_ledgers
from pitwall.plans import analytics, dashboard, forecasts, quality, reports, revisions
from pitwall.session import home_dir, new_work_dir
from pitwall.sources import sinks
from pitwall.sources.tables import load_tables

# Default parameters of the parameterized reports.
CONTEST_SEASON = 2001
CONTEST_ROUND = 2
LEADERBOARD_SEASON = 2015
LEADERBOARD_ROUND = 10
COMPARED_COMPETITORS = ("lic-000-000000", "lic-000-000001", "lic-000-000002")
COMPARED_TEAMS = ("club-000-000", "club-000-001")
REVISED_SINCE = dt.datetime(2015, 1, 1)
FRONTIER_CUTOFF = dt.datetime(2026, 1, 1)

QUANTIZED = DEFAULT.replace(quantize=True)
CARRY = DEFAULT.replace(reset_on_gap=False)


def _priced_entries(spark: SparkSession, data_dir: str, cfg: RatingConfig = DEFAULT) -> DataFrame:
    t = load_tables(spark, data_dir)
    priors = pairwise.contest_priors(replayed_ledgers(spark, data_dir, cfg), cfg)
    return pairwise.attach_entry_priors(prepare.rating_entries(t), priors)


# Ratings -------------------------------------------------------------------


def rating_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ledgers, every period replayed in order; one commit for both kinds."""
    return replayed_ledgers(spark, data_dir, DEFAULT)


def rating_replay_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ledgers, replayed anew: each league in its own task unless it is too large for one."""
    return commit_ledgers(spark, replay_ledgers(spark, load_tables(spark, data_dir), DEFAULT))


def rating_replay_quantized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy whole-number ledgers."""
    return replayed_ledgers(spark, data_dir, QUANTIZED)


def rating_replay_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledgers where unrated contests keep the last real rating."""
    return replayed_ledgers(spark, data_dir, CARRY)


def rating_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating each entity carries into its next contest, as stored beside the ledgers to go on from."""
    return rating_store(spark, data_dir).state()


def equilibrium_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One career-long rating per competitor and team, fitted to all results at once."""
    return equilibrium.equilibrium_ratings(spark, prepare.rating_entries(load_tables(spark, data_dir)))


def competitor_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lagged_priors(spark, data_dir, "competitor")


def team_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lagged_priors(spark, data_dir, "team")


def _lagged_priors(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Previous ledger row's rating in (season, round, contest_id) order, else 1000."""
    from pyspark.sql import Window

    ledgers = replayed_ledgers(spark, data_dir).where(F.col("kind") == kind)
    order = Window.partitionBy("league_id", "entity_id").orderBy("season", "round", "contest_id")
    prior = F.coalesce(F.lag("rating").over(order), F.lit(DEFAULT.initial))
    return ledgers.select("league_id", "entity_id", "contest_id", "season", "round", prior.alias("prior"))


def pending_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pending_periods(replayed_ledgers(spark, data_dir))


# Preparation ---------------------------------------------------------------


def competitor_ledger_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """The empty competitor ledger of a data folder, in place of any earlier one."""
    t = load_tables(spark, data_dir)
    return sinks.write_empty_ledger(spark, t, "competitor", home_dir(spark, "competitor-ledger", data_dir))


def team_ledger_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """The empty team ledger of a data folder, in place of any earlier one."""
    t = load_tables(spark, data_dir)
    return sinks.write_empty_ledger(spark, t, "team", home_dir(spark, "team-ledger", data_dir))


def impute_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.impute_positions(load_tables(spark, data_dir).results)


def eligible_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.eligible_entries(load_tables(spark, data_dir))


def contest_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.contest_dimension(load_tables(spark, data_dir))


def contest_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.contest_lookup(load_tables(spark, data_dir), CONTEST_SEASON, CONTEST_ROUND)


# Head to head --------------------------------------------------------------


def head_to_head_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairwise.head_to_head_pairs(prepare.rating_entries(load_tables(spark, data_dir)))


def pair_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairwise.pair_outcomes(prepare.rating_entries(load_tables(spark, data_dir)))


def attach_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairwise.attach_priors(_priced_entries(spark, data_dir))


def pair_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairwise.pair_expectations(_priced_entries(spark, data_dir))


def entry_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairwise.entry_scores(_priced_entries(spark, data_dir))


def rating_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairwise.rating_step(_priced_entries(spark, data_dir))


def competitor_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairwise.competitor_updates(_priced_entries(spark, data_dir))


def team_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairwise.team_updates(_priced_entries(spark, data_dir))


def contest_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairwise.contest_pair_counts(prepare.rating_entries(load_tables(spark, data_dir)))


def contest_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairwise.contest_balance_check(_priced_entries(spark, data_dir))


def head_to_head_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairwise.head_to_head_totals(prepare.rating_entries(load_tables(spark, data_dir)))


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairwise.teammate_head_to_head(prepare.rating_entries(load_tables(spark, data_dir)))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairwise.prediction_calibration(_priced_entries(spark, data_dir))


def k_factor_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.k_factor_search(spark, load_tables(spark, data_dir))


# Reports -------------------------------------------------------------------


def _report(fn, *args):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(load_tables(spark, data_dir), replayed_ledgers(spark, data_dir), *args)

    return job


def competitor_peaks(spark, data_dir):
    return _report(reports.peaks, "competitor")(spark, data_dir)


def team_peaks(spark, data_dir):
    return _report(reports.peaks, "team")(spark, data_dir)


def competitor_history(spark, data_dir):
    return _report(reports.career_history, "competitor")(spark, data_dir)


def team_history(spark, data_dir):
    return _report(reports.career_history, "team")(spark, data_dir)


def competitor_comparison(spark, data_dir):
    return _report(reports.comparison, "competitor", COMPARED_COMPETITORS)(spark, data_dir)


def team_comparison(spark, data_dir):
    return _report(reports.comparison, "team", COMPARED_TEAMS)(spark, data_dir)


def competitor_teams(spark, data_dir):
    return reports.entered_for(load_tables(spark, data_dir), "competitor")


def team_roster(spark, data_dir):
    return reports.entered_for(load_tables(spark, data_dir), "team")


def team_stint_history(spark, data_dir):
    return _report(reports.stint_history, "team")(spark, data_dir)


def competitor_stint_history(spark, data_dir):
    return _report(reports.stint_history, "competitor")(spark, data_dir)


def competitor_rating_extremes(spark, data_dir):
    return _report(reports.rating_extremes, "competitor")(spark, data_dir)


def team_rating_extremes(spark, data_dir):
    return _report(reports.rating_extremes, "team")(spark, data_dir)


def competitor_stint_extremes(spark, data_dir):
    return _report(reports.stint_extremes, "competitor")(spark, data_dir)


def team_stint_extremes(spark, data_dir):
    return _report(reports.stint_extremes, "team")(spark, data_dir)


def rating_bounds(spark, data_dir):
    return _report(reports.rating_bounds)(spark, data_dir)


def season_rating_bounds(spark, data_dir):
    return _report(reports.season_rating_bounds)(spark, data_dir)


def competitor_season_standings(spark, data_dir):
    return _report(reports.season_standings, "competitor")(spark, data_dir)


def team_season_standings(spark, data_dir):
    return _report(reports.season_standings, "team")(spark, data_dir)


def team_season_progress(spark, data_dir):
    return _report(reports.season_standings, "team", False)(spark, data_dir)


def competitor_season_summary(spark, data_dir):
    return _report(reports.season_summary, "competitor")(spark, data_dir)


def team_season_summary(spark, data_dir):
    return _report(reports.season_summary, "team")(spark, data_dir)


def contest_competitor_sheet(spark, data_dir):
    return _report(reports.contest_competitor_sheet)(spark, data_dir)


def contest_team_sheet(spark, data_dir):
    return _report(reports.contest_team_sheet)(spark, data_dir)


def completed_contests(spark, data_dir):
    return reports.completed_contests(load_tables(spark, data_dir))


def seasons(spark, data_dir):
    return reports.seasons(load_tables(spark, data_dir))


def resource_links(spark, data_dir):
    return reports.resource_links(prepare.ledger_rows(load_tables(spark, data_dir)))


def current_leaderboard(spark, data_dir):
    return reports.current_leaderboard(replayed_ledgers(spark, data_dir), initial=DEFAULT.initial)


def league_leaderboard_at(spark, data_dir):
    t = load_tables(spark, data_dir)
    ledgers = replayed_ledgers(spark, data_dir)
    return reports.leaderboard_at(t, ledgers, LEADERBOARD_SEASON, LEADERBOARD_ROUND, DEFAULT.initial)


def rating_volatility(spark, data_dir):
    return reports.rating_volatility(replayed_ledgers(spark, data_dir))


def season_champions(spark, data_dir):
    return _report(reports.season_champions)(spark, data_dir)


def rating_quantiles_approx(spark, data_dir):
    return analytics.rating_quantiles_approx(replayed_ledgers(spark, data_dir))


def active_competitors_approx(spark, data_dir):
    return analytics.active_competitors_approx(load_tables(spark, data_dir))


def dashboard_build(spark, data_dir):
    """All dashboard pages, written in page order."""
    t = load_tables(spark, data_dir)
    return dashboard.build_dashboard(spark, t, replayed_ledgers(spark, data_dir), new_work_dir(spark, "pages"))


def ledger_revisions(spark, data_dir):
    """Published ratings that results received since ``REVISED_SINCE`` have changed."""
    return revisions.ledger_revisions(load_tables(spark, data_dir), rating_store(spark, data_dir), REVISED_SINCE)


def next_contest_forecast(spark, data_dir):
    """Expected scores in each league's next contest on current ratings."""
    return forecasts.next_contest_forecast(load_tables(spark, data_dir), rating_store(spark, data_dir).state())


# Data quality --------------------------------------------------------------


def duplicate_results(spark, data_dir):
    return quality.duplicate_results(load_tables(spark, data_dir).results)


def result_quarantine(spark, data_dir):
    """Quarantined rows; clean and quarantined rows go to separate tables."""
    t = load_tables(spark, data_dir)
    work = new_work_dir(spark, "quarantine")
    # One job writes both tables: <work>/table=clean and <work>/table=quarantine.
    rows = quality.quarantine_rows(t)
    rows.write.partitionBy("table").parquet(work)
    return spark.read.schema(rows.schema).parquet(work).where(F.col("table") == "quarantine").drop("table")


def result_id_repair(spark, data_dir):
    """Write the results with repaired ids; returns the ids that were looked at."""
    t = load_tables(spark, data_dir)
    work = new_work_dir(spark, "id-repair")
    repairs = quality.id_repairs(t.results, t.competitors, t.teams)
    repairs.write.parquet(f"{work}/repairs")
    repairs = spark.read.schema(repairs.schema).parquet(f"{work}/repairs")
    quality.repair_ids(t.results, repairs).write.parquet(f"{work}/results")
    delivered, kept = t.results.count(), spark.read.schema(t.results.schema).parquet(f"{work}/results").count()
    if delivered != kept:
        raise RuntimeError(f"the repaired results have {kept} rows, not {delivered}")
    return repairs


def unrated_entries(spark, data_dir):
    return quality.unrated_entries(load_tables(spark, data_dir), replayed_ledgers(spark, data_dir))


def period_conflicts(spark, data_dir):
    return quality.period_conflicts(load_tables(spark, data_dir))


def league_season_activity(spark, data_dir):
    return quality.league_season_activity(load_tables(spark, data_dir))


def replay_frontier(spark, data_dir):
    return quality.replay_frontier(load_tables(spark, data_dir), FRONTIER_CUTOFF)


# Loading and publishing ----------------------------------------------------


def snapshot_load(spark, data_dir):
    """Load a snapshot into a fresh base folder; returns the loaded results."""
    return sinks.snapshot_load(spark, data_dir, new_work_dir(spark, "base"))


def publish_tables(spark, data_dir):
    t = load_tables(spark, data_dir)
    return sinks.publish_tables(spark, t, replayed_ledgers(spark, data_dir), new_work_dir(spark, "serving"))


def full_refresh(spark, data_dir):
    """Load, create empty ledgers, rate every period, publish; returns the ledgers."""
    base = new_work_dir(spark, "base")
    sinks.snapshot_load(spark, data_dir, base)
    version = sinks.current_version(spark, base)
    t = sinks.read_base(spark, version)
    ledgers = commit_ledgers(spark, replay_ledgers(spark, t, DEFAULT), f"{version}/ledgers")
    sinks.publish_tables(spark, t, ledgers, f"{version}/serving")
    return ledgers
