"""Spelling variants against comparing every pair of words."""

import random
import re
from collections import Counter
from itertools import combinations

from wattlake.llm.spellings import near_words, pivots, spelling_groups, word_counts


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def groups(counts):
    found = {w: [x for x in counts if near(w, x)] for w in counts}
    forms = {}
    for word, others in found.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None
    out = set()
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, counts[word], len(found[word]), counts.get(forms[word])))
    return out


def vocabulary(rng, letters, size):
    words = {"".join(rng.choices(letters, k=rng.randint(6, 9))) for _ in range(size)}
    for word in sorted(words):
        at = rng.randrange(len(word))
        words |= {word[:at] + rng.choice(letters) + word[at + rng.randint(0, 1) :] for _ in range(3)}
    return {w for w in words if len(w) >= 6} | {"a" * k for k in range(6, 40)}


def test_near_words_equal_all_pairs(spark):
    rng = random.Random(13)
    for letters in ("ab", "abcdé", "abcdefghijklmnopqrstuvwxyzàÿ"):
        words = vocabulary(rng, letters, 250)
        found = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
        assert sorted((r.a, r.b) for r in found) == sorted(p for p in combinations(sorted(words), 2) if near(*p))


def test_groups_equal_plain_ones(spark):
    rng = random.Random(4)
    counts = {w: 5 * 5 ** rng.randint(0, 5) + rng.randint(0, 1) for w in vocabulary(rng, "abc", 200)}
    found = spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(found) == len(counts)
    assert {tuple(r[c] for c in ("word", "form", "root", "n", "n_near", "form_n")) for r in found} == groups(counts)


def test_words_of_texts(spark):
    texts = [None, "", "Letter LETTER letter-letters", "xletter9letter", "Éclairé éclairé short", "letter " * 50_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    want = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            want[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += len(run) >= 6
    assert {r.word: r.n for r in word_counts(docs, 1).collect()} == {w: n for w, n in want.items() if n}


def test_no_words(spark):
    assert spelling_groups(spark.createDataFrame([], "word string, n long")).count() == 0


def test_pivots_are_the_rarest_two_apart():
    rng = random.Random(2)
    for _ in range(300):
        places = sorted(rng.sample(range(12), rng.randint(3, 6)))
        prefix = [(p, rng.randint(1, 9)) for p in places]
        best = min(a[1] + b[1] for a, b in combinations(prefix, 2) if b[0] - a[0] >= 2)
        i, j = pivots(prefix)
        assert prefix[j][0] - prefix[i][0] >= 2 and prefix[i][1] + prefix[j][1] == best
