"""Serving-layer reports over finished ledgers.

All reports read the committed ledgers and the dimensions; none replays
ratings. History rows are ledger rows whose entity has a dimension row in the
same league and whose contest is in the contest dimension.

Numbering windows are partitioned by an entity (whose rows the calendar
bounds) or by a period, never by a whole league: sequences that run across a
league or a league season are built from per-period offsets (a small
aggregate) plus a row number inside each period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import links
from pitwall.operators.prepare import contest_dimension
from pitwall.sources.tables import Tables

ENTITY = {"competitor": "competitor_id", "team": "team_id"}
CONTEST_INFO = ["contest_id", "date", "official_name", "short_name", "series_id"]
BOUND_STEP = 20.0
# Ratings are rounded to this many decimals before chart bounds are taken,
# so that float summation noise cannot move a bound by a whole step.
BOUND_DECIMALS = 9


def _dimension(t: Tables, kind: str) -> DataFrame:
    if kind == "competitor":
        return t.competitors.select(
            "league_id", "competitor_id", "name", "first_name", "last_name"
        )
    return t.teams.select("league_id", "team_id", "name")


def _only(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose ``column`` is one of ``values``; all rows when ``values`` is None."""
    if values is None:
        return df
    values = list(values)
    return df.where(F.col(column).isin(values) if values else F.lit(False))


def _period(df: DataFrame, season=None, round_=None) -> DataFrame:
    if season is not None:
        df = df.where(F.col("season") == F.lit(season))
    if round_ is not None:
        df = df.where(F.col("round") == F.lit(round_))
    return df


def history_rows(t: Tables, ledgers: DataFrame, kind: str, ids=None, season=None) -> DataFrame:
    """Ledger rows of one kind with entity name and contest-dimension columns.

    ``ids`` and ``season`` narrow the rows before any join; on committed
    ledgers the kind, entity and season filters reach the Parquet scan.
    """
    key = ENTITY[kind]
    selected = _period(_only(ledgers.where(F.col("kind") == kind), "entity_id", ids), season)
    rows = selected.select(
        "league_id",
        F.col("entity_id").alias(key),
        "contest_id",
        "season",
        "round",
        "rating",
        "change",
        "actual",
        "expected",
    )
    contests = contest_dimension(t).select(*CONTEST_INFO)
    return rows.join(_dimension(t, kind), ["league_id", key]).join(contests, "contest_id")


def numbered(df: DataFrame, group, coarse, fine, name: str = "contest_order") -> DataFrame:
    """Number rows 1.. within ``group`` by (coarse, fine) without a group-wide sort.

    Rows per (group, coarse) are counted, turned into running offsets over the
    small count table, and a row number inside each (group, coarse) is added.
    """
    counts = df.groupBy(*group, *coarse).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(*coarse).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy(*group, *coarse).orderBy(*fine)
    return (
        df.join(offsets, [*group, *coarse])
        .withColumn(name, F.col("_offset") + F.row_number().over(inside))
        .drop("_offset")
    )


def career_history(t: Tables, ledgers: DataFrame, kind: str, ids=None) -> DataFrame:
    """History rows numbered oldest first per entity; ``ids`` picks entities."""
    key = ENTITY[kind]
    rows = history_rows(t, ledgers, kind, ids)
    # An entity's rows are bounded by the calendar (periods times the few
    # contests a period may hold), so a window per entity stays small.
    order = Window.partitionBy("league_id", key).orderBy("season", "round", "contest_id")
    out = rows.withColumn("contest_order", F.row_number().over(order))
    cols = [
        "league_id",
        key,
        "name",
        "contest_order",
        "season",
        "round",
        "date",
        "contest_id",
        "official_name",
        "short_name",
        "series_id",
        "rating",
        "change",
        "actual",
        "expected",
    ]
    if kind == "team":
        out = out.withColumn("race_link", links.race_link(F.col("league_id"), F.col("season"), F.col("round")))
        cols.append("race_link")
    return out.select(*cols)


def peaks(t: Tables, ledgers: DataFrame, kind: str, ids=None) -> DataFrame:
    """Best rating per entity; ties go to the earliest row, NULL ranks last."""
    key = ENTITY[kind]
    rows = history_rows(t, ledgers, kind, ids)
    # Top row per entity; the rank filter lets Spark keep one row per entity
    # and task before the shuffle.
    best = Window.partitionBy("league_id", key).orderBy(
        F.desc_nulls_last("rating"), "season", "round", "contest_id"
    )
    top = rows.withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") == 1)
    race = links.race_link(F.col("league_id"), F.col("season"), F.col("round")).alias("race_link")
    common = [
        "league_id",
        key,
        "name",
        F.col("rating").alias("peak_rating"),
        "contest_id",
        F.col("short_name").alias("contest_name"),
        F.col("date").alias("contest_date"),
    ]
    if kind == "competitor":
        return top.select(
            *common,
            links.competitor_link(F.col("league_id"), F.col(key)).alias("competitor_link"),
            race,
            "first_name",
            "last_name",
        )
    return top.select(*common, links.team_link(F.col("league_id"), F.col(key)).alias("team_link"), race)


def comparison(t: Tables, ledgers: DataFrame, kind: str, ids) -> DataFrame:
    """Timelines of chosen entities on one shared sequence per league."""
    key = ENTITY[kind]
    ids = list(ids)
    rows = history_rows(t, ledgers, kind, ids)
    out = numbered(rows, ["league_id"], ["season", "round"], [key, "contest_id"])
    return out.select(
        "league_id", "contest_order", "season", "round", "date", "official_name", key, "name", "rating"
    )


def entered_for(t: Tables, kind: str) -> DataFrame:
    """Distinct (competitor, team) of results rows, named by the other side's dimension.

    kind 'competitor': teams each competitor entered for (team must exist);
    kind 'team': competitors each team fielded (competitor must exist).
    The row's own league_id is used.
    """
    pairs = t.results.select("league_id", "competitor_id", "team_id").distinct()
    if kind == "competitor":
        teams = t.teams.select("league_id", "team_id", F.col("name").alias("team_name"))
        return pairs.join(teams, ["league_id", "team_id"]).select(
            "league_id", "competitor_id", "team_id", "team_name"
        )
    comps = t.competitors.select("league_id", "competitor_id", F.col("name").alias("competitor_name"))
    return pairs.join(comps, ["league_id", "competitor_id"]).select(
        "league_id", "team_id", "competitor_id", "competitor_name"
    )


def _stint_rows(t: Tables, ledgers: DataFrame, kind: str, ids=None, partner_ids=None) -> DataFrame:
    """One row per (ledger row of ``kind``, matching results row), repeats kept.

    ``ids`` picks the ledger's entities, ``partner_ids`` the other side.
    """
    rows = history_rows(t, ledgers, kind, ids)
    other = "team_id" if kind == "competitor" else "competitor_id"
    key = ENTITY[kind]
    entered = _only(t.results.select("league_id", "contest_id", "competitor_id", "team_id"), other, partner_ids)
    return rows.join(entered, ["league_id", "contest_id", key]).select(*rows.columns, other)


def stint_history(t: Tables, ledgers: DataFrame, kind: str, ids=None, partner_ids=None) -> DataFrame:
    """Ledger of ``kind`` during each competitor-team stint.

    kind 'team': team ratings while a competitor drove for it, numbered per
    competitor; kind 'competitor': competitor ratings, numbered per team.
    ``ids`` and ``partner_ids`` select ledger entities and their partners
    (for one competitor's page: kind 'team', partner_ids=[competitor]).
    """
    rows = _stint_rows(t, ledgers, kind, ids, partner_ids)
    per = "competitor_id" if kind == "team" else "team_id"
    other = "team_id" if kind == "team" else "competitor_id"
    # A team's rows grow with the competitors it fields, so no window spans them all.
    out = numbered(rows, ["league_id", per], ["season", "round"], [other, "contest_id"])
    return out.select(
        "league_id",
        "competitor_id",
        "team_id",
        "name",
        "contest_order",
        "season",
        "round",
        "contest_id",
        "date",
        "official_name",
        "short_name",
        "rating",
        "change",
        "actual",
        "expected",
    )


def _extremes(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.max("rating").alias("max_rating"), F.min("rating").alias("min_rating"))


def rating_extremes(t: Tables, ledgers: DataFrame, kind: str, ids=None) -> DataFrame:
    key = ENTITY[kind]
    return _extremes(history_rows(t, ledgers, kind, ids), ["league_id", key])


def stint_extremes(t: Tables, ledgers: DataFrame, kind: str, ids=None, partner_ids=None) -> DataFrame:
    return _extremes(_stint_rows(t, ledgers, kind, ids, partner_ids), ["league_id", "competitor_id", "team_id"])


def _bounds(df: DataFrame, keys) -> DataFrame:
    r = F.round(F.col("rating"), BOUND_DECIMALS)
    step = F.lit(BOUND_STEP)
    return df.groupBy(*keys).agg(
        (F.floor(F.min(r) / step) * step).cast("double").alias("y_min"),
        (F.ceil(F.max(r) / step) * step).cast("double").alias("y_max"),
    )


def _both_kinds(t: Tables, ledgers: DataFrame) -> DataFrame:
    parts = []
    for kind, key in ENTITY.items():
        rows = history_rows(t, ledgers, kind)
        parts.append(
            rows.select(F.lit(kind).alias("kind"), "league_id", F.col(key).alias("entity_id"), "season", "rating")
        )
    return parts[0].unionByName(parts[1])


def rating_bounds(t: Tables, ledgers: DataFrame) -> DataFrame:
    """Chart bounds of every career history, widened to multiples of 20."""
    return _bounds(_both_kinds(t, ledgers), ["kind", "league_id", "entity_id"])


def season_rating_bounds(t: Tables, ledgers: DataFrame) -> DataFrame:
    """Chart bounds of each league season's standings, per kind."""
    return _bounds(_both_kinds(t, ledgers), ["kind", "league_id", "season"])


def _recency(rows: DataFrame) -> DataFrame:
    """Dense rank of contest_id within (league, season), latest first, per contest."""
    contests = rows.select("league_id", "season", "contest_id").distinct()
    latest = Window.partitionBy("league_id", "season").orderBy(F.desc("contest_id"))
    return contests.withColumn("recency_rank", F.dense_rank().over(latest).cast("long"))


def season_standings(
    t: Tables, ledgers: DataFrame, kind: str, with_links: bool = True, season=None
) -> DataFrame:
    """Season detail rows per league season, numbered by (round, entity, contest).

    ``season`` keeps one season (whole seasons only, so numbering is unchanged).
    """
    key = ENTITY[kind]
    rows = history_rows(t, ledgers, kind, season=season)
    out = numbered(rows, ["league_id", "season"], ["round"], [key, "contest_id"])
    cols = [
        "league_id",
        "season",
        "round",
        key,
        "name",
        "contest_order",
        "contest_id",
        "date",
        "official_name",
        "short_name",
        "series_id",
        "rating",
        "change",
        "actual",
        "expected",
    ]
    if not with_links:
        return out.select(*cols)
    out = out.join(_recency(rows), ["league_id", "season", "contest_id"]).withColumn(
        "race_link", links.race_link(F.col("league_id"), F.col("season"), F.col("round"))
    )
    return out.select(*cols, "race_link", "recency_rank")


def season_summary(t: Tables, ledgers: DataFrame, kind: str, season=None) -> DataFrame:
    """Detail rows plus one subtotal per (league, season, entity)."""
    key = ENTITY[kind]
    rows = history_rows(t, ledgers, kind, season=season)
    detail = rows.select(
        "league_id",
        "season",
        key,
        "contest_id",
        F.lit("detail").alias("level"),
        "rating",
        "change",
        "actual",
        "expected",
    )
    total = rows.groupBy("league_id", "season", key).agg(
        F.avg("rating").alias("rating"),
        F.sum("change").alias("change"),
        F.sum("actual").alias("actual"),
        F.sum("expected").alias("expected"),
    ).select(
        "league_id",
        "season",
        key,
        F.lit(None).cast("long").alias("contest_id"),
        F.lit("total").alias("level"),
        "rating",
        "change",
        "actual",
        "expected",
    )
    return detail.unionByName(total)


def completed_contests(t: Tables, season=None) -> DataFrame:
    """Calendar of each league season up to its latest round with results."""
    played = _period(t.contests, season).join(t.results.select("contest_id"), "contest_id", "left_semi")
    latest = played.groupBy("league_id", "season").agg(F.max("round").alias("_m"))
    dim = contest_dimension(t)
    out = dim.join(latest, ["league_id", "season"]).where(F.col("round") <= F.col("_m"))
    return out.select(
        "league_id",
        "season",
        "round",
        "contest_id",
        "date",
        "official_name",
        "short_name",
        "series_id",
        links.race_link(F.col("league_id"), F.col("season"), F.col("round")).alias("race_link"),
    )


def seasons(t: Tables) -> DataFrame:
    """Distinct calendar seasons per league, with or without results."""
    return t.contests.select("league_id", "season").distinct()


def contest_competitor_sheet(t: Tables, ledgers: DataFrame, season=None, round_=None) -> DataFrame:
    """One row per results row with both ledgers and both dimensions.

    ``season`` and ``round_`` narrow it to one period's contest sheets.
    """
    ledgers = _period(ledgers, season, round_)
    comp = ledgers.where(F.col("kind") == "competitor").select(
        "league_id",
        "contest_id",
        F.col("entity_id").alias("competitor_id"),
        "season",
        "round",
        F.col("rating").alias("competitor_rating"),
        F.col("change").alias("competitor_change"),
        "actual",
        "expected",
    )
    team = ledgers.where(F.col("kind") == "team").select(
        "league_id",
        "contest_id",
        F.col("entity_id").alias("team_id"),
        F.col("rating").alias("team_rating"),
        F.col("change").alias("team_change"),
    )
    comps = t.competitors.select("league_id", "competitor_id", F.col("name").alias("competitor_name"))
    teams = t.teams.select("league_id", "team_id", F.col("name").alias("team_name"))
    rows = t.results.select("league_id", "contest_id", "competitor_id", "team_id", "position")
    out = (
        rows.join(comp, ["league_id", "contest_id", "competitor_id"])
        .join(team, ["league_id", "contest_id", "team_id"])
        .join(comps, ["league_id", "competitor_id"])
        .join(teams, ["league_id", "team_id"])
    )
    return out.select(
        "league_id",
        "contest_id",
        "season",
        "round",
        "competitor_id",
        "competitor_name",
        "team_id",
        "team_name",
        "position",
        "competitor_rating",
        "competitor_change",
        "actual",
        "expected",
        "team_rating",
        "team_change",
        links.competitor_link(F.col("league_id"), F.col("competitor_id")).alias("competitor_link"),
    )


def contest_team_sheet(t: Tables, ledgers: DataFrame, season=None, round_=None) -> DataFrame:
    """Every team's measures in each contest with its name and link."""
    rows = _period(ledgers, season, round_).where(F.col("kind") == "team").select(
        "league_id",
        "contest_id",
        "season",
        "round",
        F.col("entity_id").alias("team_id"),
        "rating",
        "change",
        "actual",
        "expected",
    )
    teams = t.teams.select("league_id", "team_id", F.col("name").alias("team_name"))
    out = rows.join(teams, ["league_id", "team_id"])
    return out.select(
        "league_id",
        "contest_id",
        "season",
        "round",
        "team_id",
        "team_name",
        "rating",
        "change",
        "actual",
        "expected",
        links.team_link(F.col("league_id"), F.col("team_id")).alias("team_link"),
    )


def resource_links(ledger_keys: DataFrame) -> DataFrame:
    """Race and entity page links for every ledger row."""
    return ledger_keys.select(
        "kind",
        "league_id",
        "entity_id",
        "contest_id",
        links.race_link(F.col("league_id"), F.col("season"), F.col("round")).alias("race_link"),
        links.entity_link(F.col("kind"), F.col("league_id"), F.col("entity_id")).alias("entity_link"),
    )


def rating_state(ledgers: DataFrame, initial: float = 1000.0) -> DataFrame:
    """Rating each entity carries into its next contest, from its latest row.

    A single aggregate (max_by on the period order) with map-side partial
    aggregation; no sort of an entity's history.
    """
    order = F.struct("season", "round", "contest_id")
    latest = F.max_by(F.struct("season", "round", "contest_id", "rating"), order)
    out = ledgers.groupBy("kind", "league_id", "entity_id").agg(latest.alias("_l"))
    return out.select(
        "kind",
        "league_id",
        "entity_id",
        F.col("_l.season").alias("season"),
        F.col("_l.round").alias("round"),
        F.col("_l.contest_id").alias("contest_id"),
        F.coalesce(F.col("_l.rating"), F.lit(initial)).alias("rating"),
        F.col("_l.rating").isNotNull().alias("rated"),
    )


def pending_periods(ledgers: DataFrame) -> DataFrame:
    """Periods with any unrated competitor ledger row."""
    return (
        ledgers.where((F.col("kind") == "competitor") & F.col("rating").isNull())
        .select("league_id", "season", "round")
        .distinct()
    )


LEADERBOARD_SIZE = 10


def current_leaderboard(ledgers: DataFrame, top: int = LEADERBOARD_SIZE, initial: float = 1000.0) -> DataFrame:
    """The ``top`` highest current ratings per league and kind, ranked 1..top.

    Current rating is the state an entity carries into its next contest;
    entities whose latest row is unrated are left out. Ties go to the smaller
    entity id. The rank filter lets Spark keep only the top rows per group
    before the shuffle, so a league with very many entities stays cheap.
    """
    state = rating_state(ledgers, initial).where(F.col("rated"))
    order = Window.partitionBy("kind", "league_id").orderBy(F.desc("rating"), "entity_id")
    ranked = state.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "kind", "league_id", F.col("rank").cast("int").alias("rank"), "entity_id", "rating", "season", "round", "contest_id"
    )


def season_champions(t: Tables, ledgers: DataFrame) -> DataFrame:
    """Per league season, the competitor with the highest season-end rating.

    Season-end rating is the competitor's last non-NULL rating of the season
    by (round, contest_id); ties go to the smaller competitor id. Two
    aggregates with partial aggregation: no sort of a league season.
    """
    rated = ledgers.where((F.col("kind") == "competitor") & F.col("rating").isNotNull())
    last = F.max_by(F.col("rating"), F.struct("round", "contest_id"))
    season_end = rated.groupBy("league_id", "season", "entity_id").agg(last.alias("rating"))
    order = F.struct(-F.col("rating"), F.col("entity_id"))
    best = season_end.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("rated_competitors"),
        F.min_by(F.struct("entity_id", "rating"), order).alias("_b"),
    )
    names = t.competitors.select("league_id", "competitor_id", "name")
    return best.select(
        "league_id",
        "season",
        F.col("_b.entity_id").alias("competitor_id"),
        F.col("_b.rating").alias("rating"),
        "rated_competitors",
    ).join(names, ["league_id", "competitor_id"], "left").select(
        "league_id", "season", "competitor_id", "name", "rating", "rated_competitors"
    )


def leaderboard_at(t: Tables, ledgers: DataFrame, season: int, round_: int, initial: float = 1000.0) -> DataFrame:
    """Ratings and ranks of every entity of each league as they stood after one period.

    The period need not exist in a league. Ratings equal to six decimals share a
    rank. Ranks come from counts per distinct rating, added up within whole rating
    points and then over those, so no task sorts a whole league.
    """
    until = F.struct("season", "round") <= F.struct(F.lit(season).alias("season"), F.lit(round_).alias("round"))
    names = t.competitors.select(F.lit("competitor").alias("kind"), "league_id", F.col("competitor_id").alias("entity_id"), "name").union(
        t.teams.select(F.lit("team"), "league_id", "team_id", "name")
    )
    state = rating_state(ledgers.where(until), initial).join(names, ["kind", "league_id", "entity_id"])
    state = state.withColumn("_tie", F.round("rating", 6).cast("decimal(20,6)"))
    group = ["kind", "league_id"]
    ties = state.groupBy(*group, "_tie").agg(F.count("*").alias("_n")).withColumn("_point", F.floor("_tie"))
    points = ties.groupBy(*group, "_point").agg(F.sum("_n").alias("_n"))
    above = lambda within, by: F.coalesce(
        F.sum("_n").over(Window.partitionBy(*within).orderBy(F.desc(by)).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    points = points.select(*group, "_point", above(group, "_point").alias("_above"))
    ranks = ties.withColumn("_inside", above([*group, "_point"], "_tie")).join(points, [*group, "_point"])
    ranks = ranks.select(*group, "_tie", (1 + F.col("_above") + F.col("_inside")).cast("long").alias("rank"))
    return state.join(ranks, [*group, "_tie"]).select(
        "kind", "league_id", "rank", "entity_id", "name", "rating", "rated", "season", "round", "contest_id"
    )


#: Ratings that spread this many times as much as the season's average are unstable.
UNSTABLE_TIMES = 2.0


def rating_volatility(ledgers: DataFrame, times: float = UNSTABLE_TIMES) -> DataFrame:
    """Spread of the rating changes of every entity and season.

    Unrated rows count in no measure. An entity is unstable when its volatility
    exceeds ``times`` the average of its kind, league and season.
    """
    group = ["kind", "league_id", "season"]
    spread = F.stddev_samp("change")
    rows = ledgers.groupBy(*group, "entity_id").agg(
        F.count("change").alias("rated_contests"),
        F.when(spread < 1e-6, 0.0).otherwise(spread).alias("volatility"),
        F.max(F.abs("change")).alias("largest_change"),
    )
    usual = rows.groupBy(*group).agg(F.avg("volatility").alias("_usual"))
    return rows.join(usual, group).select(
        "kind",
        "league_id",
        "entity_id",
        "season",
        "rated_contests",
        "volatility",
        "largest_change",
        F.coalesce(F.col("volatility") > times * F.col("_usual"), F.lit(False)).alias("unstable"),
    )
