"""Judge the quality of texts by rules that vote, weighted by how reliable they turn out to be.

Each rule looks at one count of a text and votes for good or bad text, or abstains between its two limits.
No labels are needed: expectation-maximisation estimates how often each rule is right on good and on bad
texts, from where the rules agree.  A text is kept if its posterior probability of being good is at
least one half, so a single wrong vote does not decide.

Texts that are too short to judge, or mostly repeated, fail beforehand and take no part in the estimate.

The votes of a text are one of at most 3 ** len(RULES) patterns.  Only the number of texts with each pattern is
needed to fit the rules, so this is all that leaves the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.lake import materialize
from wattlake.llm.words import Block, Strings, blocks, mix, words

SYMBOLS = "#*$%&|<>"
FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
WINDOW_WORDS = 3


class Rule(NamedTuple):
    """Votes good up to one limit of `share`, bad from the other on, and abstains between them."""

    name: str
    share: str
    good: float
    bad: float


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.02, 0.1),
    Rule("repeated words", "n_repeat_words / n_words", 0.1, 0.3),
    Rule("repeated lines", "n_dup_lines / n_lines", 0.05, 0.3),
    Rule("capitals", "n_capitals / word_chars", 0.1, 0.3),
    Rule("shouting", "n_exclamations / n_words", 0.02, 0.2),
    Rule("words of symbols", "n_odd / n_words", 0.05, 0.2),
    Rule("long words", "word_chars / n_words", 8.0, 12.0),
    Rule("few different words", "1 - n_different / n_words", 0.6, 0.85),
)

ROUNDS = 100
"""Most rounds of expectation-maximisation; it ends earlier once the estimates stand still."""

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_exclamations",
    "n_odd",
    "n_different",
]


def _marks(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOL, _CAPITAL, _EXCLAMATION = _marks(SYMBOLS), _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _marks("!")
_LETTER = _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 0xC3)
"""Bytes that begin a letter; from U+00C0 on, every character counts as one."""
_GAP = _marks(" \t\n\x0b\x0c\r")
_LATER = (np.arange(256) & 0xC0) == 0x80
"""Bytes that continue a character."""


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many flags are set in each range."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[ends] - total[starts]


def _per_text(owner: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Numbers that are equal only within a text."""
    return mix(numbers + mix(owner.astype(np.uint64) + np.uint64(1)))


def text_counts(block: Block) -> dict[str, np.ndarray]:
    """The counts of every text of a block, over all of it."""
    data, offsets = block.data, block.offsets
    first, last, n = offsets[:-1], offsets[1:], len(offsets) - 1
    found, strings = words(block), Strings(data)
    exact = strings.numbers(found.starts, found.ends)
    n_words = np.diff(found.offsets)
    owner = np.repeat(np.arange(n), n_words)

    at = np.flatnonzero(np.arange(len(exact)) + WINDOW_WORDS <= found.offsets[1:][owner])
    window = _per_text(owner[at], exact[at])
    for k in range(1, WINDOW_WORDS):
        window = mix(window + exact[at + k])
    _, place, times = np.unique(window, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(exact), dtype=bool)
    for k in range(WINDOW_WORDS):
        repeated[at[times[place] > 1] + k] = True

    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    edge[1:][data == ord("\n")] = True
    line_starts = np.flatnonzero(edge[:-1])
    line_ends = np.append(line_starts[1:], len(data))[: len(line_starts)]
    line_ends = line_ends - (data[line_ends - 1] == ord("\n")) if len(line_starts) else line_ends
    written = np.searchsorted(found.starts, line_ends) > np.searchsorted(found.starts, line_starts)
    line_starts, line_ends = line_starts[written], line_ends[written]
    line_owner = np.searchsorted(offsets, line_starts, side="right") - 1
    _, kept = np.unique(_per_text(line_owner, strings.numbers(line_starts, line_ends)), return_index=True)
    n_lines = np.bincount(line_owner, minlength=n)

    _, different = np.unique(_per_text(owner, exact), return_index=True)
    odd = (_sums(_LETTER[data], found.starts, found.ends) == 0) | (_sums(_SYMBOL[data], found.starts, found.ends) > 0)
    return {
        "n_words": n_words,
        "word_chars": _sums(~_GAP[data] & ~_LATER[data], first, last),
        "n_symbols": _sums(_SYMBOL[data], first, last),
        "n_dup_lines": n_lines - np.bincount(line_owner[kept], minlength=n),
        "n_repeat_words": np.bincount(owner[repeated], minlength=n),
        "n_lines": n_lines,
        "n_capitals": _sums(_CAPITAL[data], first, last),
        "n_exclamations": _sums(_EXCLAMATION[data], first, last),
        "n_odd": np.bincount(owner[odd], minlength=n),
        "n_different": np.bincount(owner[different], minlength=n),
    }


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            counts = text_counts(block)
            ids = batch["doc_id"].slice(block.first, len(block.offsets) - 1)
            yield pa.RecordBatch.from_arrays([ids, *[pa.array(counts[c].astype(np.int64)) for c in COUNTS]], names=["doc_id", *COUNTS])


def _vote(rule: Rule) -> Column:
    """2 for good, 0 for bad, 1 for neither; a text without words gets no vote."""
    share = F.expr(rule.share.replace(" / ", " / nullif(", 1) + ", 0)")
    return F.when(share <= rule.good, 2).when(share >= rule.bad, 0).otherwise(1)


class Reliability(NamedTuple):
    """Share of good texts, and for each rule how often it votes good when it votes on a good and on a bad text."""

    good: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def evidence(self) -> np.ndarray:
        """What a bad vote, an abstention and a good vote of each rule add to the log-odds of good text."""
        bad = np.log((1 - self.on_good) / (1 - self.on_bad))
        return np.stack([bad, np.zeros(len(bad)), np.log(self.on_good / self.on_bad)], axis=1)

    def odds(self) -> float:
        return float(np.log(self.good / (1 - self.good)))


def estimate(votes: np.ndarray, n: np.ndarray) -> Reliability:
    """Fit the rules to `n` texts with each row of votes by expectation-maximisation.

    It starts from the belief that a text with a bad vote is more likely bad, and ends where another round changes nothing.
    One text of either kind is added to every count, so that no rule is ever taken as certain.  No rule is taken as
    worse than chance: where one seems to be, its votes count for nothing.
    """
    n = n.astype(np.float64)
    belief = np.where((votes == 0).any(axis=1), 0.2, 0.9)
    for _ in range(ROUNDS):
        weight = np.stack([n * belief, n * (1 - belief)])
        for_good, against = weight @ (votes == 2), weight @ (votes == 0)  # a row for good and one for bad texts
        on_good, on_bad = (for_good + 1) / (for_good + against + 2)
        either = (for_good.sum(axis=0) + 1) / ((for_good + against).sum(axis=0) + 2)
        on_good, on_bad = np.where(on_good < on_bad, either, (on_good, on_bad))
        found = Reliability(float((weight[0].sum() + 1) / (n.sum() + 2)), on_good, on_bad)
        odds = found.odds() + found.evidence()[np.arange(votes.shape[1]), votes].sum(axis=1)
        before, belief = belief, 1 / (1 + np.exp(-odds))
        if np.abs(belief - before).max(initial=0) < 1e-9:
            break
    return found


def judged_texts(docs: DataFrame) -> DataFrame:
    """Counts of every text (`doc_id`, `text`) and the probability that it is `good`, by all rules together.

    Returns `doc_id`, the columns of COUNTS, `failed` (too short or mostly repeated) and `good`.  The rules are fitted to the same
    texts, other than those that failed.  A null text counts as empty.  Repeated rows count each; other columns are ignored.
    """
    fields = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    counted = docs.select("doc_id", "text").mapInArrow(_counted, fields).withColumn("failed", F.expr(FAILED))
    counted = materialize(counted, "text-counts")
    votes = [_vote(rule) for rule in RULES]
    patterns = counted.where("not failed").groupBy(*[v.alias(f"v{i}") for i, v in enumerate(votes)]).agg(F.count("*").alias("n")).collect()
    table = np.array([list(row) for row in patterns], dtype=np.int64).reshape(-1, len(RULES) + 1)
    rules = estimate(table[:, :-1], table[:, -1])
    odds = F.lit(rules.odds())
    for vote, (bad, _, good) in zip(votes, rules.evidence().tolist(), strict=True):
        odds = odds + F.when(vote == 2, good).when(vote == 0, bad).otherwise(0.0)
    return counted.withColumn("good", 1 / (1 + F.exp(-odds)))
