"""From raw results to ledger rows and rateable entries.

Every contest belongs to exactly one league, the rating pool; the league of a
ledger row or entry is therefore always the contest's league. Text ids are
compared exactly (case and spaces count) and only within a league.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.tables import SESSION_DATES, Tables

KINDS = ("competitor", "team")
MEASURES = ("change", "rating", "actual", "expected")
LEDGER_KEY = ["kind", "league_id", "entity_id", "contest_id"]
LEDGER_COLUMNS = ["kind", "league_id", "entity_id", "contest_id", "season", "round", *MEASURES]


def contest_periods(t: Tables) -> DataFrame:
    """(contest_id, league_id, season, round) of every calendar contest."""
    return t.contests.select("contest_id", "league_id", "season", "round")


def ledger_rows(t: Tables, repeats: bool = False) -> DataFrame:
    """Distinct (kind, league, entity, contest) of results rows with a known contest.

    Shared entries, NULL positions and ids without a dimension row all give
    rows. Repeats are collapsed before the join, so the join sees each
    (contest, entity) once; with ``repeats`` they stay, for readers that collapse them.
    """
    keys = t.results.select(
        "contest_id",
        F.expr("stack(2, 'competitor', competitor_id, 'team', team_id) as (kind, entity_id)"),
    )
    keys = keys if repeats else keys.distinct()
    return keys.join(contest_periods(t), "contest_id").select(
        "kind", "league_id", "entity_id", "contest_id", "season", "round"
    )


def empty_ledger(t: Tables, kind: str) -> DataFrame:
    """The ledger of one kind with all four measures NULL."""
    rows = ledger_rows(t).where(F.col("kind") == F.lit(kind))
    return rows.select(
        "league_id",
        "entity_id",
        "contest_id",
        "season",
        "round",
        *[F.lit(None).cast("double").alias(m) for m in MEASURES],
    )


def contest_position_maxima(results: DataFrame) -> DataFrame:
    """Largest classified position of each contest over all its results rows."""
    return results.groupBy("contest_id").agg(F.max("position").alias("max_position"))


def impute_positions(results: DataFrame) -> DataFrame:
    """Non-classified entries share last place: NULL becomes max position + 1.

    The maximum covers every results row of the contest (shared and unmatched
    rows included) and the contest is identified by contest_id alone. A
    contest where nobody is classified keeps NULL positions. The maximum is an
    aggregate joined back, not a window, so a very large contest is
    pre-aggregated map-side instead of sorted in one task.
    """
    maxima = contest_position_maxima(results)
    return results.join(maxima, "contest_id", "left").select(
        "contest_id",
        "league_id",
        "competitor_id",
        "team_id",
        "shared",
        F.col("position").alias("raw_position"),
        F.coalesce(F.col("position"), F.col("max_position") + F.lit(1)).alias("position"),
    )


def _eligible_results(t: Tables) -> DataFrame:
    """Unshared results rows of known contests with imputed positions.

    Columns: contest_id, league_id, season, round, competitor_id, team_id,
    position. The dimension checks are left to the callers.
    """
    maxima = contest_position_maxima(t.results)
    per_contest = t.contests.select("contest_id", "league_id", "season", "round").join(
        maxima, "contest_id", "left"
    )
    rows = t.results.where(F.col("shared") == F.lit(False)).select(
        "contest_id", "competitor_id", "team_id", "position"
    )
    return rows.join(per_contest, "contest_id").select(
        "contest_id",
        "league_id",
        "season",
        "round",
        "competitor_id",
        "team_id",
        F.coalesce(F.col("position"), F.col("max_position") + F.lit(1)).alias("position"),
    )


def _known_competitors(t: Tables) -> DataFrame:
    return t.competitors.select("league_id", "competitor_id")


def _known_teams(t: Tables) -> DataFrame:
    return t.teams.select("league_id", "team_id")


def eligible_entries(t: Tables) -> DataFrame:
    """Results rows that take part in rating, one row per row (repeats kept).

    Known contest, competitor and team in the contest's league, shared=false
    (a NULL flag is not eligible), position imputed. Adds the contest's
    season, round and official name, the competitor abbreviation and the team
    name as stored.
    """
    base = _eligible_results(t)
    competitors = t.competitors.select("league_id", "competitor_id", "abbreviation")
    teams = t.teams.select("league_id", "team_id", F.col("name").alias("team_name"))
    names = t.contests.select("contest_id", "official_name")
    return (
        base.join(competitors, ["league_id", "competitor_id"])
        .join(teams, ["league_id", "team_id"])
        .join(names, "contest_id")
        .select(
            "league_id",
            "contest_id",
            "season",
            "round",
            "official_name",
            "competitor_id",
            "abbreviation",
            "team_id",
            "team_name",
            "position",
        )
    )


def rating_entries(t: Tables, repeats: bool = False) -> DataFrame:
    """Distinct (league, contest, season, round, competitor, team, position).

    The rateable entries: eligible results rows collapsed, so a re-delivered
    row counts once while a second entry of one competitor (another team or
    another position) stays a separate entry. Repeats are collapsed before
    the dimension checks to shrink their shuffles; with ``repeats`` they stay, for
    readers that collapse them.
    """
    base = _eligible_results(t)
    base = base if repeats else base.distinct()
    return base.join(_known_competitors(t), ["league_id", "competitor_id"], "left_semi").join(
        _known_teams(t), ["league_id", "team_id"], "left_semi"
    ).select("league_id", "contest_id", "season", "round", "competitor_id", "team_id", "position")


def contest_dimension(t: Tables) -> DataFrame:
    """Calendar contests that have a series row, plus its short name.

    A contest whose (league_id, series_id) names no series row is left out;
    contests without results stay. The obsolete session dates are dropped.
    """
    series = t.series.select("league_id", "series_id", "short_name")
    return t.contests.drop(*SESSION_DATES).join(series, ["league_id", "series_id"]).select(
        "contest_id",
        "league_id",
        "season",
        "round",
        "date",
        "time",
        "official_name",
        "series_id",
        "scheduled_laps",
        "course_length_km",
        "qualifying_date",
        "short_name",
    )


def contest_lookup(t: Tables, season: int, round_: int) -> DataFrame:
    """Contest-dimension rows of one period, across all leagues."""
    return contest_dimension(t).where(
        (F.col("season") == F.lit(season)) & (F.col("round") == F.lit(round_))
    )
