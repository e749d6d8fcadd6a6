"""Reference SQL (DuckDB dialect) for every query whose result SQL can state.

Statements read the five source tables as views named results, contests,
competitors, teams and series. Three kinds live beside the modules:

* ``<package>/sql/<query>.sql``: plain statements over the source tables;
* ``operators/sql/ctes/ledgers*.sql``: the rating replay itself as one
  recursive CTE per rating mode, defining ``ledgers``;
* ``plans/ledger_sql/<query>.sql``: reports that read ``ledgers``.

``reference_sql()`` composes the last two into self-contained statements, so
ledger-based reports are checked against a replay SQL computes on its own.
"""

from __future__ import annotations

from pathlib import Path

ROOT = Path(__file__).parent
_FOLDERS = ("operators", "sources", "plans", "streaming")

# Queries whose result is a full pair of ledgers, and the replay mode behind them.
LEDGER_RESULTS = {
    "rating_replay": "ledgers",
    "rating_replay_by_league": "ledgers",
    "rating_resume": "ledgers",
    "rating_correction_replay": "ledgers",
    "rating_stream": "ledgers",
    "full_refresh": "ledgers",
    "rating_replay_quantized": "ledgers_quantized",
    "rating_replay_carry": "ledgers_carry",
}
LEDGER_COLUMNS = "kind, league_id, entity_id, contest_id, season, round, change, rating, actual, expected"


def source_sql() -> dict[str, str]:
    """{query name: SQL text} of the plain statements over the source tables."""
    out = {}
    for folder in _FOLDERS:
        for path in sorted((ROOT / folder / "sql").glob("*.sql")):
            out[path.stem] = path.read_text()
    return out


def ledger_cte(mode: str = "ledgers") -> str:
    """The recursive CTE list (without ``WITH RECURSIVE``) that defines ``ledgers``."""
    return (ROOT / "operators" / "sql" / "ctes" / f"{mode}.sql").read_text()


def ledger_reference_sql() -> dict[str, str]:
    """{query name: SQL text} of reports that read a ``ledgers`` view.

    The view holds both finished ledgers (kind, league_id, entity_id,
    contest_id, season, round, change, rating, actual, expected).
    """
    root = ROOT / "plans" / "ledger_sql"
    return {path.stem: path.read_text() for path in sorted(root.glob("*.sql"))}


def with_ledgers(sql: str, mode: str = "ledgers") -> str:
    """``sql`` made self-contained: the replay CTE first, the statement inside."""
    return f"WITH RECURSIVE\n{ledger_cte(mode)}\nSELECT * FROM (\n{sql}\n) AS report"


def reference_sql() -> dict[str, str]:
    """{query name: self-contained SQL text} for every query SQL can state."""
    out = source_sql()
    for name, mode in LEDGER_RESULTS.items():
        out[name] = f"WITH RECURSIVE\n{ledger_cte(mode)}\nSELECT {LEDGER_COLUMNS} FROM ledgers"
    for name, sql in ledger_reference_sql().items():
        out[name] = with_ledgers(sql)
    return out
