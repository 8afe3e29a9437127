"""Groups of near copies against comparing every pair of shingle sets."""

import random
import re

import pytest

from wattlake.llm.components import connected_components
from wattlake.llm.near_copies import near_copy_groups


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def random_texts(rng):
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    texts = [None, "", " \t", "one", "ONE", "one two", "a b c d e", "a b c d\u00a0e", "a b c d e f"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([20, 60, 150]))
        for _ in range(15):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
        texts += [texts[-1], texts[-1].upper()]
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(spark, seed):
    rng = random.Random(seed)
    rows = list(enumerate(random_texts(rng)))
    rng.shuffle(rows)
    sets = {i: shingle_set(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = groups(links, sets)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component long")
    found = near_copy_groups(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets
    }
    assert len(found) == len(rows)


def test_no_documents(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(200, 260)] + [(5, 5)] + [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    rng.shuffle(links)
    nodes = {n for a, b in links if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r["node"], r["component"]) for r in found) == sorted(groups([x for x in links if x[0] != x[1]], nodes).items())
