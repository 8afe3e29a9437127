"""Repair the turn structure of conversations with the cheapest edits.

A conversation is well formed if it is empty, or if user and assistant take turns, the user begins and the
assistant ends, with at most one system turn before them.  Turns can be kept, given another role,
deleted, or inserted without text.  Of all cheapest lists of edits, the one whose initials come
first in ASCII order is taken.

The edits are found in one pass over a conversation's turns.  For each role that may come last so far, the best list is held as
the last node of a chain, so that lists share their beginnings.  Every node has a rolling hash of its list and,
beside its parent, a link to an ancestor further up.  So the first difference of two equally cheap lists is
found in a number of steps that grows with the logarithm of their length.

Turns are read in sorted order and leave as soon as all lists agree on them.  What a task holds of a long conversation
is a few numbers for each turn, not its texts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
"""Added for each truncated turn that is not deleted."""
SPACES = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"

# The states are the initials of the role that came last; a list may end with none or an assistant.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_FINAL = ("", "a")
_ROLES = {"u": "user", "a": "assistant"}
_HASH_BASE, _HASH_PRIME = 0x1F3D5B79A2C4E6, (1 << 61) - 1

_FIELDS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("place", pa.int64()),
        ("turn", pa.int64()),
        ("edit", pa.string()),
        ("fault", pa.string()),
        ("clash", pa.bool_()),
        ("cost", pa.int64()),
        ("role", pa.string()),
        ("text", pa.string()),
    ]
)


class Edit:
    """The last edit of a list; the edits before it are its parent's."""

    __slots__ = ("depth", "hash", "initial", "parent", "jump")

    def __init__(self, parent: Edit | None, initial: str):
        self.initial = initial
        if parent is None:
            self.depth, self.hash, self.parent, self.jump = 0, 0, self, self
            return
        self.depth = parent.depth + 1
        self.hash = (parent.hash * _HASH_BASE + ord(initial)) % _HASH_PRIME
        self.parent = parent
        far = parent.jump
        self.jump = far.jump if parent.depth - far.depth == far.depth - far.jump.depth else parent

    def ancestor(self, depth: int) -> Edit:
        """The list's first `depth` edits."""
        node = self
        while node.depth > depth:
            node = node.jump if node.jump.depth >= depth else node.parent
        return node


def _spelled_alike(a: Edit, b: Edit) -> bool:
    """Whether two lists of one length have the same initials, read one by one down to where they are shared."""
    while a is not b:
        if a.initial != b.initial:
            return False
        a, b = a.parent, b.parent
    return True


def _spelling(node: Edit) -> str:
    out = []
    while node.depth:
        out.append(node.initial)
        node = node.parent
    return "".join(reversed(out))


def precedes(a: Edit, b: Edit) -> bool:
    """Whether the initials of `a` come before those of `b` in ASCII order."""
    depth = min(a.depth, b.depth)
    x, y = a.ancestor(depth), b.ancestor(depth)
    if x.hash == y.hash:
        return a.depth < b.depth if _spelled_alike(x, y) else _spelling(a) < _spelling(b)
    while x.parent.hash != y.parent.hash:
        x, y = (x.jump, y.jump) if x.jump.hash != y.jump.hash else (x.parent, y.parent)
    # Equal hashes may belong to different lists; then the initials themselves decide.
    return x.initial < y.initial if _spelled_alike(x.parent, y.parent) else _spelling(a) < _spelling(b)


def _shared(a: Edit, b: Edit) -> Edit:
    """The longest beginning that two lists have in common."""
    depth = min(a.depth, b.depth)
    a, b = a.ancestor(depth), b.ancestor(depth)
    while a is not b:
        a, b = (a.jump, b.jump) if a.jump is not b.jump else (a.parent, b.parent)
    return a


class _Conversation:
    """The turns read so far, and the best list of edits for each role that may come last."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.best: dict[str, tuple[int, Edit]] = {"": (0, Edit(None, ""))}
        self.seen: set[bytes] = set()
        self.before: str | None = None
        self.waiting: deque[tuple] = deque()
        self.written, self.last = 0, ""

    def _fault(self, role: str, text: str) -> str | None:
        said = text.rstrip(SPACES)
        if not said:
            return "blank"
        digest = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if digest in self.seen:
            return "duplicate"
        self.seen.add(digest)
        return None if said[-1] in SENTENCE_ENDS else "truncated"

    @staticmethod
    def _offer(best: dict, last: str, cost: int, parent: Edit, initial: str) -> None:
        held = best.get(last)
        if held is None or cost < held[0]:
            best[last] = (cost, Edit(parent, initial))
        elif cost == held[0]:
            edit = Edit(parent, initial)
            if precedes(edit, held[1]):
                best[last] = (cost, edit)

    def _insert(self) -> None:
        """Allow up to two new turns here; more would only cost more."""
        for _ in range(2):
            for last, (cost, edit) in list(self.best.items()):
                self._offer(self.best, _FOLLOWS[last][-1], cost + COST[INSERT], edit, INSERT)

    def read(self, turn: int | None, role: str | None, text: str | None) -> None:
        role, text = role or "", text or ""
        fault, initial = self._fault(role, text), role[:1]
        clash = self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        self.waiting.append((turn, role, text, fault, clash))
        self._insert()
        best: dict[str, tuple[int, Edit]] = {}
        more = TRUNCATED_COST if fault == "truncated" else 0
        for last, (cost, edit) in self.best.items():
            self._offer(best, last, cost + COST[DELETE], edit, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            follows = _FOLLOWS[last]
            if initial and initial in follows:
                self._offer(best, initial, cost + COST[KEEP] + more, edit, KEEP)
            self._offer(best, follows[-1], cost + COST[REROLE] + more, edit, REROLE)
        self.best = best

    def settled(self, rows: list[tuple]) -> None:
        """Write the turns on which all lists agree."""
        edits = [edit for _, edit in self.best.values()]
        common = edits[0]
        for edit in edits[1:]:
            common = _shared(common, edit)
        initials = []
        while common.depth > self.written:
            initials.append(common.initial)
            common = common.parent
        for initial in reversed(initials):
            turn, role, text, fault, clash = (None, "", "", None, False) if initial == INSERT else self.waiting.popleft()
            cost = COST[initial]
            if initial != DELETE:
                cost += TRUNCATED_COST if fault == "truncated" else 0
                role = role if initial == KEEP else _ROLES[_FOLLOWS[self.last][-1]]
                self.last = role[:1]
            rows.append((self.conv_id, self.written, turn, initial, fault, clash, cost, role, text))
            self.written += 1

    def finish(self, rows: list[tuple]) -> None:
        self._insert()
        ends = [self.best[last] for last in _FINAL if last in self.best]
        cost, edit = ends[0]
        for other, last in ends[1:]:
            if other < cost or other == cost and precedes(last, edit):
                cost, edit = other, last
        self.best = {"": (cost, edit)}
        self.settled(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in _FIELDS]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FIELDS, strict=True)], schema=_FIELDS)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    case = None
    for batch in batches:
        rows: list[tuple] = []
        for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if case is None or case.conv_id != conv_id:
                if case is not None:
                    case.finish(rows)
                case = _Conversation(conv_id)
            case.read(turn, role, text)
        if case is not None:
            case.settled(rows)
        yield _batch(rows)
    if case is not None:
        rows = []
        case.finish(rows)
        yield _batch(rows)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation (`conv_id`, `turn`, `role`, `text`), in order of `place`.

    `edit` is K (kept), R (other role), D (deleted) or I (inserted); the turns other than deleted ones, with their
    `role` and `text`, are the repaired conversation.  `fault` names what was first found wrong with a turn: 'blank',
    'duplicate' (role and text occurred earlier) or 'truncated' (no sentence end); the first two are always deleted.
    `clash` marks turns whose role may not follow the one before them.  `cost` adds up to the conversation's cost.

    Turns follow each other by number, those without one first; equal numbers by role and text.  A null role fits nowhere and a null
    text is blank.  Turns with a null `conv_id` form one conversation.  Other columns are ignored.
    """
    order = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(*order).repartition("conv_id").sortWithinPartitions(*order)
    fields = "conv_id long, place long, turn long, edit string, fault string, clash boolean, cost long, role string, text string"
    return ordered.mapInArrow(_repair, fields)


def audits(edits: DataFrame) -> DataFrame:
    """One row per conversation from its `repaired_turns`: what was wrong, the edits, their cost and a digest of the result.

    `gaps` counts the numbers missing between the smallest and the largest turn.  `repaired_sha256` is that of the
    repaired turns as lines of `role:text`.
    """
    line = F.when(F.col("edit") != DELETE, F.concat("role", F.lit(":"), "text"))
    steps = F.array_sort(F.collect_list(F.struct("place", "edit", line.alias("line"))))
    count = lambda condition: F.count_if(condition).alias
    found = edits.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))).alias("gaps"),
        *[count(F.col("fault") == fault)(fault) for fault in ("blank", "duplicate", "truncated")],
        count(F.col("clash"))("illegal"),
        F.sum("cost").alias("cost"),
        steps.alias("steps"),
    )
    lines = F.filter(F.col("steps.line"), lambda x: x.isNotNull())
    return found.select(
        "conv_id",
        F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        "blank",
        "duplicate",
        "truncated",
        "illegal",
        "cost",
        F.array_join("steps.edit", "").alias("audit"),
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"),
    )
