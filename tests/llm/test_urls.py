"""Verdicts on made-up addresses."""

import itertools

import pytest

from wattlake.llm.urls import judged

CASES = [
    (None, "", "", None, "allow"),
    ("no scheme/casino", "", "", None, "block"),
    ("https://Shop.Example.COM/de/a?b#c", "shop.example.com", "/de/a", "example.com/de/", "block"),
    ("https://example.com/DE/", "example.com", "/DE/", None, "allow"),
    ("https://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
    ("http://a.example.net/en/casino", "a.example.net", "/en/casino", "example.net/en/", "allow"),
    ("http://a.example.net/fr/", "a.example.net", "/fr/", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://x.org/fr/free-bets", "x.org", "/fr/free-bets", "org/fr/", "allow"),
    ("http://free.example.com/free", "free.example.com", "/free", None, "allow"),
    ("http://free-bets.example.com/", "free-bets.example.com", "/", None, "block"),
    ("http://casinos.example.com/freedom/alphabets", "casinos.example.com", "/freedom/alphabets", None, "allow"),
    ("ftp://ÄB.com#a://b/c", "Äb.com", "", None, "allow"),
    ("http://a.com/x\ny?q", "a.com", "/x\ny", None, "allow"),
    ("://", "", "", None, "allow"),
]


@pytest.mark.parametrize("parts", [1, 4])
def test_verdicts(spark, parts):
    pages = spark.createDataFrame([(i, c[0], "<p>") for i, c in enumerate(CASES)], "page_id long, url string, path string").repartition(parts)
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged(pages).collect()}
    assert found == {i: c[1:] for i, c in enumerate(CASES)}
    assert judged(pages.limit(0)).count() == 0


def test_own_vocabulary_equals_plain_search(spark):
    urls = [f"http://{a}.example.com/{b}?ref={c}" for a in ("red", "reds", "blue") for b in ("green-red", "greenred", "blue_x") for c in ("x", "black", "")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    strict, soft = ["black"], ["red", "green", "blue"]
    for row in judged(pages, {"org/": "allow"}, strict, soft).collect():
        terms = {"".join(run) for letters, run in itertools.groupby(urls[row["page_id"]], str.isalnum) if letters}
        assert (row["strict"], row["soft"]) == (sorted(terms & set(strict)), sorted(terms & set(soft)))
        assert (row["verdict"] == "block") == bool(row["strict"] or len(row["soft"]) > 1)
    assert {r["verdict"] for r in judged(pages, strict=[], soft=[]).collect()} == {"allow"}
