"""Group the spelling variants of words: words one letter apart, of which one is far more frequent.

Comparing all words is avoided by pivotal grams.  A word's letter pairs are ordered from rare to frequent over all
words, and its three rarest are its prefix.  Among these, dynamic programming picks the two rarest
that do not overlap, its pivots.  One edit cannot change both.  So of two near words, the one whose prefix ends earlier has
a pivot that the other has in its prefix.

Where the edit is limits the position of that pivot: either it comes after the first pivot, and both words begin alike up to there, or
it comes before the second, and they end alike from there on.  What is left is halved, and the edit is in one half only.  So words are
posted under the letters that must then be alike, more than half of the word, and compared only where they meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.lake import materialize

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 6
LEAST_OCCURRENCES = 5
FORM_RATIO = 5
"""A form occurs at least this many times as often as its variant."""
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_PREFIX_GRAMS = 3  # one edit changes at most two of them


def word_counts(docs: DataFrame, least: int = LEAST_OCCURRENCES) -> DataFrame:
    """`word` and its number of occurrences `n` in the whole column `text`, for words that occur `least` times.

    Words are maximal runs of Latin letters, six or more, with A-Z lower-cased.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{LEAST_LETTERS},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    lower = F.translate("run", _CAPITALS, _CAPITALS.lower())
    return words.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def pivots(prefix: list[tuple[int, int]]) -> tuple[int, int]:
    """Indexes of the two letter pairs (place, frequency) that do not overlap and are rarest together.

    The prefix is sorted by place.  `rarest` is the best first pair for all second ones reached so far.
    """
    found, least, rarest, first = (0, 0), math.inf, 0, 0
    for second, (place, frequency) in enumerate(prefix):
        while prefix[first][0] <= place - 2:
            if prefix[first][1] < prefix[rarest][1]:
                rarest = first
            first += 1
        if first and prefix[rarest][1] + frequency < least:
            found, least = (rarest, second), prefix[rarest][1] + frequency
    return found


def _beginnings(word: str, place: int, length: int) -> list[tuple[int, str, str]]:
    """What a word of `length` shares with this one if they begin alike up to the letter pair at `place`: length, start and end."""
    alike = place + 2
    middle = alike + (length - alike) // 2
    return [(length, word[:middle], ""), (length, word[:alike], word[len(word) - length + middle :])]


def _endings(word: str, place: int, length: int) -> list[tuple[int, str, str]]:
    """The same if they end alike from the letter pair at `place` on."""
    middle = (length - len(word) + place) // 2
    return [(length, word[:middle], word[place:]), (length, "", word[max(0, len(word) - length + middle) :])]


def _posted(frequencies: dict[str, int]):
    rank = {gram: i for i, gram in enumerate(sorted(frequencies, key=lambda g: (frequencies[g], g)))}

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for word in batch["word"].to_pylist():
                ranks = [rank[word[i : i + 2]] for i in range(len(word) - 1)]
                last, n = sorted(ranks)[_PREFIX_GRAMS - 1], len(word)
                prefix = [i for i, r in enumerate(ranks) if r <= last]
                first, second = (prefix[k] for k in pivots([(i, frequencies[word[i : i + 2]]) for i in prefix]))
                posts = {(False, *key) for i in prefix for key in _beginnings(word, i, n) + _endings(word, i, n)}
                for length in (n - 1, n, n + 1):
                    posts |= {(True, *key) for key in _beginnings(word, first, length) + _endings(word, second, length)}
                for column, values in zip(columns, zip(*posts, strict=True)):
                    column += values
                columns[4] += [(word, last)] * len(posts)
            pivot, length, start, end, of = columns
            word, last = zip(*of, strict=True) if of else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in ((word, pa.string()), (last, pa.int32()), (pivot, pa.bool_()), (length, pa.int32()), (start, pa.string()), (end, pa.string()))],
                names=["word", "last", "pivot", "length", "start", "end"],
            )

    return post


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (`a`, `b`, a < b) of distinct words that differ by one inserted, deleted or replaced letter.

    `word` holds words as `word_counts` gives them.  They have 90 different letters, so there are at
    most 8,100 letter pairs, whose frequencies every task gets.
    """
    grams = F.explode(F.expr("transform(sequence(1, char_length(word) - 1), i -> substring(word, i, 2))"))
    frequencies = {r["gram"]: r["n"] for r in words.select(grams.alias("gram")).groupBy("gram").agg(F.count("*").alias("n")).collect()}
    posted = words.select("word").mapInArrow(_posted(frequencies), "word string, last int, pivot boolean, length int, start string, end string")
    posted = materialize(posted, "letter-pairs")
    keys = ["length", "start", "end"]
    one = posted.where("pivot").select(*keys, F.col("word").alias("one"), F.col("last").alias("one_last"))
    other = posted.where("not pivot").select(*keys, F.col("word").alias("other"), F.col("last").alias("other_last"))
    met = one.join(other, keys).where("one_last <= other_last AND one <> other").where(F.levenshtein("one", "other", 1) == 1)
    return met.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct()


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """`word` and the `root` that its chain of forms ends in; each round doubles the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return roots


def spelling_groups(counts: DataFrame) -> DataFrame:
    """The form of each word (`word`, `n` as from `word_counts`): its most frequent near word, if that is far more frequent.

    Returns `word`, `form`, `root` (the end of the chain of forms, the word itself if it has none), `n`, `n_near` (near words)
    and `form_n`.  Of equally frequent near words the first in code-point order is taken.  Words must be distinct.
    """
    words = materialize(counts.select("word", "n"), "word-counts")
    pairs = materialize(near_words(words), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    near = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word")
    best = near.agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    found = words.join(best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n")), "word", "left")
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = materialize(found.withColumns({c: F.when(is_form, F.col(c)) for c in ("form", "form_n")}), "word-forms")
    # Each step of a chain multiplies the occurrences, which bounds its length.
    least, most = found.agg(F.min("n"), F.max("n")).first()
    steps = math.floor(math.log(most / least, FORM_RATIO) + 1e-9) if most else 0
    roots = _roots(found.where("form is not null"), steps)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
