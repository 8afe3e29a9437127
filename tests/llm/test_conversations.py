"""Repaired conversations against trying every list of edits.  All turns are made up for the test."""

import hashlib
import random
import re
from itertools import product

import pytest

from wattlake.llm import conversations
from wattlake.llm.conversations import Edit, audits, precedes, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        said = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        if not said:
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append(None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """(cost, initials, repaired lines) over every list with at most three inserted turns at each place."""
    wrong, found = faults(turns), []
    new = [("I", role, "", 2) for role in ("user", "assistant")]
    gaps = [[()], [(x,) for x in new], list(product(new, new))]
    gaps = [g for group in gaps for g in group]

    def walk(i, cost, edits, result):
        for gap in gaps:
            here = (cost + sum(g[3] for g in gap), edits + "I" * len(gap), result + [(g[1], g[2]) for g in gap])
            initials = "".join(r[:1] or "?" for r, _ in here[2])
            if not re.fullmatch("s?(ua)*u?", initials) or found and here[0] > min(found)[0]:
                continue
            if i == len(turns):
                if re.fullmatch("(s?(ua)+)?", initials):
                    found.append((here[0], here[1], [f"{r}:{t}" for r, t in here[2]]))
                continue
            role, text = turns[i]
            walk(i + 1, here[0] + 3, here[1] + "D", here[2])
            if wrong[i] in ("blank", "duplicate"):
                continue
            more = wrong[i] == "truncated"
            walk(i + 1, here[0] + more, here[1] + "K", here[2] + [(role, text)])
            for other in ("user", "assistant"):
                walk(i + 1, here[0] + 2 + more, here[1] + "R", here[2] + [(other, text)])

    walk(0, 0, "", [])
    return min(found)


def test_equals_trying_all_edits(spark):
    rng = random.Random(11)
    texts = ["Yes.", "No!", "So", "Why? ", " \t", "", "Good.\n", " "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    cases = {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 4))] for i in range(60)}
    rows = [(i, k, role, text, "x") for i, turns in cases.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = {r.conv_id: r for r in audits(repaired_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert found.keys() == cases.keys()
    for i, turns in cases.items():
        cost, edits, lines = cheapest(turns)
        row, wrong = found[i], faults(turns)
        assert (row.cost, row.audit) == (cost, edits), turns
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(wrong.count, ("blank", "duplicate", "truncated")))
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert row.gaps == 0


def test_missing_numbers_nulls_and_ties(spark):
    rows = [
        (1, None, "user", "First.", ""),
        (1, 7, "assistant", "Last.", ""),
        (1, 2, "user", "Second.", ""),
        (1, 2, "assistant", "Tied.", ""),
        (2, None, None, None, ""),
        (None, 1, "user", "Hello.", ""),
        (None, 2, "assistant", "Hello.", ""),
    ]
    found = {r.conv_id: r for r in audits(repaired_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (found[1].gaps, found[1].audit) == (4, "KKKK")
    assert (found[2].gaps, found[2].blank, found[2].audit, found[2].cost) == (0, 1, "D", 3)
    assert found[None].audit == "KK"


def test_no_turns(spark):
    assert audits(repaired_turns(spark.createDataFrame([], SCHEMA))).count() == 0


def test_long_conversation_leaves_in_pieces(spark):
    """Turns of one conversation span many Arrow batches; a wrong role in front is repaired alone."""
    n = 30_000
    rows = [(5, 0, "tool", "Odd.", "")] + [(5, k, ("assistant", "user")[k % 2], f"Turn {k}.", "") for k in range(1, n + 1)]
    edits = repaired_turns(spark.createDataFrame(rows, SCHEMA))
    counts = {r.edit: r["count"] for r in edits.groupBy("edit").count().collect()}
    assert counts == {"K": n, "D": 1}
    assert audits(edits).first().audit == "D" + "K" * n


@pytest.mark.parametrize("prime", [conversations._HASH_PRIME, 7])
def test_order_of_lists_also_when_hashes_collide(monkeypatch, prime):
    monkeypatch.setattr(conversations, "_HASH_PRIME", prime)
    rng = random.Random(3)
    root = Edit(None, "")
    lists = [(root, "")]
    for _ in range(400):
        node, text = lists[-1] if rng.random() < 0.8 else rng.choice(lists)
        initial = rng.choice("KKKI")
        lists.append((Edit(node, initial), text + initial))
    for _ in range(3000):
        (a, x), (b, y) = rng.choice(lists), rng.choice(lists)
        assert precedes(a, b) == (x < y)
