"""Judge pages by their address: site rules first, else a weighted vocabulary.

An Aho-Corasick automaton finds every term of the vocabulary in one pass over an address.  A
term counts if neither side continues it with a letter or digit.  One strict term blocks a
page, as do several different soft ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT = ["casino", "escort", "escorts", "gambling", "hentai", "malware", "phishing", "porn", "porno", "spam", "viagra", "warez", "xxx"]
SOFT = [
    "ad", "ads", "adult", "bet", "bets", "bonus", "cheap", "click", "crack", "dating", "download", "farm", "free", "jackpot",
    "keygen", "loan", "loans", "lottery", "nude", "pharmacy", "pills", "poker", "prize", "promo", "sex", "slots", "torrent",
    "track", "tracker", "win",
]
LEAST_SOFT = 2
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule (`host/path`) that holds for the page's host or a parent domain and starts its path; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, slash, start = rule.partition("/")
        fits.append(F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def found_terms(url: Column, strict: list[str] = STRICT, soft: list[str] = SOFT) -> Column:
    """The different `strict` and `soft` terms of an address, as a struct of two sorted arrays."""
    if not strict and not soft:
        none = F.array().cast("array<string>")
        return F.struct(none.alias("strict"), none.alias("soft"))
    automaton = ahocorasick.Automaton()
    for kind, terms in enumerate((strict, soft)):
        for term in terms:
            automaton.add_word(term, (kind, term))
    automaton.make_automaton()

    def search(urls: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in urls:
            rows = []
            for url in batch.to_pylist():
                text, hits = (url or "").lower(), (set(), set())
                for end, (kind, term) in automaton.iter(text):
                    start = end + 1 - len(term)
                    if not text[max(0, start - 1) : start].isalnum() and not text[end + 1 : end + 2].isalnum():
                        hits[kind].add(term)
                rows.append({"strict": sorted(hits[0]), "soft": sorted(hits[1])})
            yield pa.array(rows, pa.struct({"strict": pa.list_(pa.string()), "soft": pa.list_(pa.string())}))

    return F.arrow_udf(search, "strict array<string>, soft array<string>")(url)


def judged(pages: DataFrame, rules: dict[str, str] = RULES, strict: list[str] = STRICT, soft: list[str] = SOFT) -> DataFrame:
    """A verdict for every page (`page_id`, `url`) by site rules and a vocabulary of lower-case terms.

    Returns `page_id`, `host`, `path`, `rule`, `verdict` (`allow` or `block`) and the `strict` and `soft` terms
    found.  A rule decides alone; without one the terms do.  An address that is null or lacks `://` has an
    empty host and path, so no rule holds for it.  Repeated rows are judged each.
    """
    url = F.col("url")
    found = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), found_terms(url, strict, soft).alias("found"))
    found = found.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    decided = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()], F.lit(None))
    by_terms = F.when((F.size("found.strict") > 0) | (F.size("found.soft") >= LEAST_SOFT), "block").otherwise("allow")
    return found.select("page_id", "host", "path", "rule", F.coalesce(decided, by_terms).alias("verdict"), "found.*")
