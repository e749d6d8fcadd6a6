"""Conversation repair against a search over all edits, on chat turns made up for the test."""

import hashlib
import heapq
import random
from collections import defaultdict
from itertools import pairwise

import pytest

from pitwall.llm import edit_audits
from pitwall.llm.conversations import plan_repairs, repair_report, repaired_turns
from pitwall.llm.edit_audits import Turn, best_audits, finished

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
TURNS = "conv_id long, turn long, role string, text string, part string"


def cheapest(turns):
    """(cost, audit, repaired turns): audits in order of cost, then alphabet, until one ends properly."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, said, out = heapq.heappop(heap)
        if i > len(turns):
            return cost, audit, out
        if (i, said) in seen:
            continue
        seen.add((i, said))
        if i == len(turns) and said in ("", "a"):
            heapq.heappush(heap, (cost, audit, i + 1, said, out))
        for role in ("user", "assistant"):
            if (said, role[0]) in NEXT:
                heapq.heappush(heap, (cost + 5, audit + "I", i, role[0], (*out, (role, ""))))
        if i == len(turns):
            continue
        role, text, must_go, truncated = turns[i]
        heapq.heappush(heap, (cost + 2, audit + "D", i + 1, said, out))
        for letter, price, to in (("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")):
            if not must_go and (said, to[:1]) in NEXT:
                heapq.heappush(heap, (cost + price + 5 * truncated, audit + letter, i + 1, NEXT[said, to[:1]], (*out, (to, text))))


def expected(rows):
    """The report on one conversation's rows (turn, role, text), by plain rules."""
    rows = [(n, " " if r is None else r, " " if t is None else t) for n, r, t in rows]
    rows.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1], hashlib.sha256(x[2].encode()).digest()))
    turns, faults, seen = [], [0, 0, 0], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end not in ".!?" else None
        if fault is not None:
            faults[fault] += 1
        seen.add((role, text))
        turns.append((role, text, fault in (0, 1), fault == 2))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns))
    numbers = {n for n, *_ in rows if n is not None}
    cost, audit, out = cheapest(turns)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults, illegal, cost, audit, digest), list(out)


@pytest.fixture(scope="module")
def conversations():
    rng, found = random.Random(5), {}
    texts = ["Yes.", "No!", "And then", "Why?  \n", "", "  ", None, "Ok."]
    for conv in range(60):
        size = 700 if conv == 30 else rng.randint(1, 12)  # one conversation with most of all turns
        found[conv] = [
            (rng.choice([None, *range(size * 2)]), rng.choice(["user", "assistant", "system", "tool", "", None]), rng.choice([*texts, f"Text {rng.random()}."]))
            for _ in range(size)
        ]
    return found


def test_repairs_equal_a_search_over_all_edits(spark, conversations):
    turns = spark.createDataFrame([(c, *row, "other") for c, rows in conversations.items() for row in rows], TURNS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # few rows, but many partitions
    try:
        plan = plan_repairs(turns)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert plan.where("conv_id = 30").count() > 1
    found = {row[0]: tuple(row)[1:] for row in repair_report(plan).collect()}
    repaired = defaultdict(list)
    for row in repaired_turns(plan).orderBy("part", "place").collect():
        repaired[row["conv_id"]].append((row["role"], row["text"]))
    for conv, rows in conversations.items():
        report, out = expected(rows)
        assert found[conv] == report
        assert repaired[conv] == out


def test_equal_hashes_are_told_apart(monkeypatch):
    turns = [Turn(role, False, False) for role in ("user", "user", "assistant", "assistant", "user", "user", "assistant")]
    audits = lambda: finished({at: (cost, str(audit)) for at, (cost, audit) in best_audits(turns).items()})
    right = audits()
    assert right == cheapest([(t.role, "", False, False) for t in turns])[:2]
    monkeypatch.setattr(edit_audits, "_PRIME", 1)
    assert audits() == right


def test_rows_without_conversation_and_no_rows(spark):
    lost = spark.createDataFrame([(None, 1, "user", "Hello.", "x")], TURNS)
    assert repair_report(plan_repairs(lost)).isEmpty()
    assert repair_report(plan_repairs(lost.limit(0))).isEmpty()
