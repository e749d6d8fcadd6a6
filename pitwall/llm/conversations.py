"""Repairing the structure of chat conversations with the fewest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Turns without text and repeated turns have to go; keeping a turn
that breaks off costs extra (see ``edit_audits`` for the edits and their costs).

Turns are sorted by conversation and turn over all tasks, so one very long conversation
is spread over many. Each task works out its part for every state the part could begin
in; only these summaries of a conversation that crosses tasks meet in one place.

A null role or text counts as one space and a null turn comes first. Turns with one number
are ordered by role and a hash of their text. Turns without a conv_id belong to no
conversation and are left out. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pitwall.llm.edit_audits import ENDINGS, INSERT_COST, START, Turn, best_audits, edited, finished
from pitwall.llm.tables import stage

_SPACE = " \t\n\v\f\r"
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
_COUNTS = ["blank", "duplicate", "truncated", "illegal"]

_PATHS = "paths array<struct<into:int, out:int, cost:long, audit:string>>"
_PART = (
    "conv_id {id}, part int, first_turn long, last_turn long, turns long, blank long, duplicate long, truncated long, "
    f"illegal long, first_role string, last_role string, rows array<struct<role:string, text:string>>, whole boolean, {_PATHS}"
)
_CHOICE = "conv_id {id}, part int, into int, cost long, audit string"
_REPORT = (
    "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _typed(schema: str, df: DataFrame) -> str:
    return schema.format(id=df.schema["conv_id"].dataType.simpleString())


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def _arrow(rows: list[dict], like: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, like)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns in order over all partitions, with ``_again``: said before in an earlier turn."""
    space = F.lit(" ")
    turns = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")
    )
    turns = turns.withColumn("_digest", F.unhex(F.sha2("text", 256)))
    key = ["conv_id", "role", "_digest"]
    said = turns.groupBy(*key).agg(F.min(F.struct("turn")).alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    turns = turns.join(stage(said, "repeated-turns"), key, "left")
    turns = turns.withColumn("_again", F.coalesce(F.struct("turn") > F.col("_first"), F.lit(False))).drop("_first")
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "_digest"]
    return turns.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).sortWithinPartitions(*order)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[dict], bool]]:
    """Turns of each conversation in a partition, and whether others come before and after it."""
    run, inner = [], False
    for batch in batches:
        for row in batch.to_pylist():
            if run and run[-1]["conv_id"] != row["conv_id"]:
                yield run, inner
                run, inner = [], True
            run.append(row)
    if run:
        yield run, False


def _part(rows: list[dict], whole: bool) -> dict:
    """Faults and best audits of one conversation's turns within a partition."""
    counts, turns, before = dict.fromkeys(_COUNTS, 0), [], None
    for row in rows:
        text = row["text"].rstrip(_SPACE)
        same = before is not None and all(row[c] == before[c] for c in ("turn", "role", "text"))
        fault = "blank" if not text else "duplicate" if row["_again"] or same else "truncated" if text[-1] not in ".!?" else None
        if fault:
            counts[fault] += 1
        if before is not None and (before["role"][:1], row["role"][:1]) not in LEGAL:
            counts["illegal"] += 1
        turns.append(Turn(row["role"], fault in ("blank", "duplicate"), fault == "truncated"))
        before = row
    paths = [(into, {at: (c, str(a)) for at, (c, a) in best_audits(turns, into).items()}) for into in range(1 if whole else 4)]
    if whole:
        cost, audit = finished(paths[0][1])
        found = [{"into": START, "out": START, "cost": cost, "audit": audit}]
    else:
        found = [{"into": into, "out": at, "cost": c, "audit": a} for into, best in paths for at, (c, a) in best.items()]
    numbers = [row["turn"] for row in rows if row["turn"] is not None]
    return counts | {
        "conv_id": rows[0]["conv_id"], "part": rows[0]["part"], "whole": whole, "paths": found,
        "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None), "turns": len(set(numbers)),
        "first_role": rows[0]["role"], "last_role": rows[-1]["role"], "rows": [{"role": r["role"], "text": r["text"]} for r in rows],
    }


def _parts(like: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, size = [], 0
        for rows, whole in _conversations(batches):
            ready.append(_part(rows, whole))
            size += sum(len(r["text"]) for r in rows)
            if size > 1_000_000:
                yield _arrow(ready, like)
                ready, size = [], 0
        yield _arrow(ready, like)

    return run


def _choose(like: pa.Schema):
    def run(table: pa.Table) -> pa.Table:
        """The cheapest way through all parts of one conversation, earliest in the alphabet among equals."""
        parts = sorted(table.to_pylist(), key=lambda p: p["part"])
        best = {START: (0, "", ())}
        for part in parts:
            after: dict[int, tuple] = {}
            for path in part["paths"]:
                if path["into"] in best:
                    cost, audit, steps = best[path["into"]]
                    option = (cost + path["cost"], audit + path["audit"], (*steps, path))
                    have = after.get(path["out"])
                    if have is None or option[:2] < have[:2]:
                        after[path["out"]] = option
            best = after
        _, audit = finished({at: b[:2] for at, b in best.items()})
        steps = next(b[2] for at, b in best.items() if b[1] + ENDINGS[at] == audit)
        pieces = [p["audit"] for p in steps[:-1]]
        pieces.append(audit[sum(map(len, pieces)) :])
        costs = [p["cost"] for p in steps]
        costs[-1] += INSERT_COST * (len(pieces[-1]) - len(steps[-1]["audit"]))
        rows = [
            {"conv_id": part["conv_id"], "part": part["part"], "into": path["into"], "cost": cost, "audit": piece}
            for part, path, cost, piece in zip(parts, steps, costs, pieces, strict=True)
        ]
        return pa.Table.from_pylist(rows, like)

    return run


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest edits for ``turns`` (conv_id, turn, role, text), one row for each part of a conversation.

    ``rows`` holds the part's turns, ``audit`` the edits from state ``into`` on; the other
    columns count faults.
    """
    ordered = _ordered(turns)
    schema = _typed(_PART, turns)
    parts = stage(ordered.mapInArrow(_parts(_arrow_schema(turns.sparkSession, schema)), schema), "conversation-parts")
    schema = _typed(_CHOICE, turns)
    # At most two conversations of each partition cross its bounds.
    crossing = parts.where("not whole").select("conv_id", "part", "paths")
    choices = stage(
        crossing.groupBy("conv_id").applyInArrow(_choose(_arrow_schema(turns.sparkSession, schema)), schema), "conversation-paths"
    )
    alone = parts.where("whole").select("*", F.inline("paths").alias("into", "out", "cost", "audit")).drop("out")
    joined = parts.where("not whole").join(choices, ["conv_id", "part"])
    return alone.unionByName(joined).drop("paths", "whole")


def repaired_turns(plan: DataFrame) -> DataFrame:
    """(conv_id, part, place, role, text) of the repaired conversations; order by part and place."""
    schema = _typed("conv_id {id}, part int, place int, role string, text string", plan)
    like = _arrow_schema(plan.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                turns, _ = edited([(r["role"], r["text"]) for r in part["rows"]], part["audit"], part["into"])
                yield _arrow([{"conv_id": part["conv_id"], "part": part["part"], "place": i, "role": r, "text": t} for i, (r, t) in enumerate(turns)], like)

    return plan.select("conv_id", "part", "into", "audit", "rows").mapInArrow(run, schema)


class _Report:
    """Sums up the parts of one conversation in order; only counts, letters and a running hash are held."""

    def __init__(self, conv_id):
        self.row = dict.fromkeys(_COUNTS, 0) | {"conv_id": conv_id, "cost": 0}
        self.audit, self.hash, self.first = [], hashlib.sha256(), True
        self.turns, self.least, self.last_turn, self.last_role = 0, None, None, None

    def add(self, part: dict) -> None:
        for name in [*_COUNTS, "cost"]:
            self.row[name] += part[name]
        if self.last_role is not None and (self.last_role[:1], part["first_role"][:1]) not in LEGAL:
            self.row["illegal"] += 1
        self.last_role = part["last_role"]
        if part["turns"]:
            self.turns += part["turns"] - (part["first_turn"] == self.last_turn)
            self.least = part["first_turn"] if self.least is None else self.least
            self.last_turn = part["last_turn"]
        self.audit.append(part["audit"])
        for role, text in edited([(r["role"], r["text"]) for r in part["rows"]], part["audit"], part["into"])[0]:
            self.hash.update(f"{'' if self.first else chr(10)}{role}:{text}".encode())
            self.first = False

    def finished(self) -> dict:
        gaps = self.last_turn - self.least + 1 - self.turns if self.turns else 0
        return self.row | {"gaps": gaps, "audit": "".join(self.audit), "repaired_sha256": self.hash.hexdigest()}


def repair_report(plan: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and letters of its audit, and a hash of the result.

    gaps counts missing turn numbers, illegal the neighbours whose roles may not follow each
    other, and repaired_sha256 is over ``role:text`` of the repaired turns, joined by newlines.
    """
    schema = _typed(_REPORT, plan)
    like = _arrow_schema(plan.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            ready = []
            for part in batch.to_pylist():
                if report is None or report.row["conv_id"] != part["conv_id"]:
                    if report is not None:
                        ready.append(report.finished())
                    report = _Report(part["conv_id"])
                report.add(part)
            yield _arrow(ready, like)
        if report is not None:
            yield _arrow([report.finished()], like)

    # A hash needs its text in order, so the parts of a conversation pass through one task, one by one.
    return plan.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(run, schema)
