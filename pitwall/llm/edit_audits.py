"""Cheapest edits that turn a row of chat turns into an alternating conversation.

An audit is one letter for each edit, in order: K keeps a turn, R gives it another role,
D deletes it, I inserts an empty turn. Turns are taken one by one, and for each state
that the conversation can be in only the best audit so far is kept. Audits share their
beginnings: each is a node that links to the audit it extends. A node also links
to its ancestors 1, 2, 4, ... letters back and has a hash of its letters, so two audits of
equal cost are compared by a search for their longest common beginning.
"""

from __future__ import annotations

from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: What was said last: nothing yet, a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a turn whose role begins with this letter.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The role that a new or reroled turn gets in each state.
ROLES = ["user", "user", "assistant", "user"]
#: Turns to insert at the end of a conversation that stops in each state.
ENDINGS = ["", INSERT * 2, INSERT, ""]

_PRIME, _BASE = (1 << 61) - 1, 0x1D872B41A0F7C3


class Turn(NamedTuple):
    role: str
    must_go: bool
    truncated: bool


class Audit:
    """A shared list of letters: this one and all those of the audit it extends."""

    __slots__ = ("letter", "depth", "hash", "back")

    def __init__(self, letter: str = "", before: Audit | None = None):
        self.letter, self.depth, self.hash, self.back = letter, 0, 0, []
        if before is not None:
            self.depth = before.depth + 1
            self.hash = (before.hash * _BASE + ord(letter)) % _PRIME
            self.back.append(before)
            while len(self.back[-1].back) >= len(self.back):
                self.back.append(self.back[-1].back[len(self.back) - 1])

    def __str__(self) -> str:
        letters, at = [], self
        while at.depth:
            letters.append(at.letter)
            at = at.back[0]
        return "".join(reversed(letters))

    def first(self, depth: int) -> Audit:
        """The audit of only the first ``depth`` letters."""
        at = self
        while at.depth > depth:
            at = at.back[(at.depth - depth).bit_length() - 1]
        return at

    def __lt__(self, other: Audit) -> bool:
        least = min(self.depth, other.depth)
        a, b = self.first(least), other.first(least)
        if a is b:
            return self.depth < other.depth
        if a.hash != b.hash:
            for k in reversed(range(len(a.back))):
                if k < len(a.back) and a.back[k].hash != b.back[k].hash:
                    a, b = a.back[k], b.back[k]
            if a.back[0] is b.back[0]:
                return a.letter < b.letter
        # Other nodes with an equal hash: compare the letters themselves.
        return str(self) < str(other)


Best = dict[int, tuple[int, Audit]]


def _offer(best: Best, state: int, cost: int, letter: str, before: Audit) -> bool:
    """Take an audit as the best of ``state`` if it is cheaper, or as cheap and earlier in the alphabet."""
    have = best.get(state)
    if have and have[0] < cost:
        return False
    audit = Audit(letter, before)
    if have and have[0] == cost and not audit < have[1]:
        return False
    best[state] = (cost, audit)
    return True


def best_audits(turns: list[Turn], state: int = START) -> Best:
    """For each state the conversation can be in after ``turns``: the cheapest cost and audit from ``state`` on."""
    best: Best = {state: (0, Audit())}
    for turn in turns:
        fresh = list(best)
        while fresh:  # turns inserted before this one
            fresh = [
                to for at in fresh
                if _offer(best, to := FOLLOWS[at, ROLES[at][0]], best[at][0] + INSERT_COST, INSERT, best[at][1])
            ]
        after: Best = {}
        for at, (cost, audit) in best.items():
            _offer(after, at, cost + DELETE_COST, DELETE, audit)
            if turn.must_go:
                continue
            stays = cost + TRUNCATED_COST * turn.truncated
            _offer(after, FOLLOWS[at, ROLES[at][0]], stays + REROLE_COST, REROLE, audit)
            if (at, turn.role[:1]) in FOLLOWS:
                _offer(after, FOLLOWS[at, turn.role[:1]], stays, KEEP, audit)
        best = after
    return best


def finished(best: dict[int, tuple[int, str]]) -> tuple[int, str]:
    """The cheapest cost and audit that ends the conversation properly."""
    return min((cost + INSERT_COST * len(ENDINGS[at]), audit + ENDINGS[at]) for at, (cost, audit) in best.items())


def edited(turns: list[tuple[str, str]], audit: str, state: int = START) -> tuple[list[tuple[str, str]], int]:
    """(role, text) of each turn after the edits, and the state reached."""
    rows, left = [], iter(turns)
    for letter in audit:
        role, text = (ROLES[state], "") if letter == INSERT else next(left)
        if letter == DELETE:
            continue
        role = ROLES[state] if letter == REROLE else role
        rows.append((role, text))
        state = FOLLOWS[state, role[0]]
    return rows, state
