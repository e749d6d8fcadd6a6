"""Small hand-built snapshots for worked cases.

A contest is written as a list of "competitor/team:position" tokens, with "-"
for a NULL position and a trailing "*" for a shared entry, for example
``["a/X:1", "b/Y:-", "c/Z:3*"]``. All such rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from pitwall.sources.tables import SCHEMAS, Tables, tables_from_frames

LEAGUE = 1


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def parse(token: str):
    shared = token.endswith("*")
    token = token.rstrip("*")
    who, pos = token.split(":")
    comp, team = who.split("/")
    return comp, team, (None if pos == "-" else int(pos)), shared


def snapshot(spark: SparkSession, rounds, league: int = LEAGUE, season: int = 2000,
             shared_null=(), extra_competitors=(), extra_teams=()) -> Tables:
    """One league, one contest per round; rounds are lists of tokens.

    ``shared_null`` lists (round, competitor) pairs whose shared flag is NULL.
    """
    results, contests = [], []
    comps, teams = set(extra_competitors), set(extra_teams)
    for i, tokens in enumerate(rounds, start=1):
        cid = league * 1000 + i
        contests.append(
            _row(SCHEMAS["contests"], contest_id=cid, league_id=league, season=season, round=i,
                 date=dt.date(season, 1, 1) + dt.timedelta(days=7 * i),
                 official_name=f"Contest {i}", series_id="s1")
        )
        for token in tokens:
            comp, team, pos, shared = parse(token)
            comps.add(comp)
            teams.add(team)
            flag = None if (i, comp) in shared_null else shared
            results.append(
                _row(SCHEMAS["results"], contest_id=cid, league_id=league, competitor_id=comp,
                     team_id=team, position=pos, position_text=str(pos or "NC"), shared=flag,
                     received_at=dt.datetime(season, 1, 1) + dt.timedelta(days=7 * i))
            )
    frames = {
        "results": spark.createDataFrame(results, SCHEMAS["results"]),
        "contests": spark.createDataFrame(contests, SCHEMAS["contests"]),
        "competitors": spark.createDataFrame(
            [_row(SCHEMAS["competitors"], competitor_id=c, league_id=league, name=c.upper())
             for c in sorted(comps)], SCHEMAS["competitors"]),
        "teams": spark.createDataFrame(
            [_row(SCHEMAS["teams"], team_id=t, league_id=league, name=f"Team {t}")
             for t in sorted(teams)], SCHEMAS["teams"]),
        "series": spark.createDataFrame(
            [_row(SCHEMAS["series"], series_id="s1", league_id=league, name="Series", short_name="S1")],
            SCHEMAS["series"]),
    }
    return tables_from_frames(**frames)


def ledger_dict(df):
    """{(kind, entity_id, round): (change, rating, actual, expected)} of a ledger DataFrame."""
    return {
        (r["kind"], r["entity_id"], r["round"]): (r["change"], r["rating"], r["actual"], r["expected"])
        for r in df.collect()
    }
