"""Language of a text from unigrams of word pieces, summed over every segmentation.

The pieces are a fixed public vocabulary.  Each language has its own probability for
each piece.  A word can be cut into pieces in many ways, and its probability in a language is the
sum over all of them, which a forward pass over the word's bytes gives.  The sums are kept as logarithms, so a
word may have any length.  A text is the product of its words.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.words import LOWER, Strings, blocks, words

TRAINING_ROWS = 5_000
"""About so many labelled documents of each language, spread evenly over all it has, are used to fit the probabilities."""
UNKNOWN = "und"
_KNOWN_WORDS = 1 << 19
_PLACES = 1 << 17
"""Bytes of new words that are searched for pieces at a time."""


class Vocabulary(NamedTuple):
    """Sorted numbers of all pieces, and the lengths in bytes that pieces have."""

    numbers: np.ndarray
    sizes: np.ndarray


class Pieces(NamedTuple):
    """The vocabulary, the languages, and one row of log-probabilities for each piece."""

    vocabulary: Vocabulary
    languages: list[str]
    chances: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """The pieces in a file of base64 pieces and ranks, and all single bytes; case and a leading space don't count."""
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]).strip().lower() for line in lines if line.strip()}
    pieces = sorted(pieces - {b""} | {bytes([b]) for b in range(256)})
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    return Vocabulary(np.unique(Strings(data, LOWER).numbers(ends - sizes, ends)), np.unique(sizes))


def _find(numbers: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted number stands; len(numbers) if it is absent."""
    at = np.minimum(np.searchsorted(numbers, wanted), len(numbers) - 1)
    return np.where(numbers[at] == wanted, at, len(numbers))


def _piece_counts(vocabulary: Vocabulary, languages: list[str]):
    numbers = vocabulary.numbers

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each piece occurs anywhere in the words of each language."""
        total = np.zeros((len(languages), len(numbers) + 1), dtype=np.int64)
        for batch in batches:
            langs = np.array([languages.index(x) for x in batch["lang"].to_pylist()], dtype=np.int64)
            for block in blocks(batch["text"]):
                found, strings = words(block), Strings(block.data, LOWER)
                lang = np.repeat(langs[block.first : block.first + len(found.offsets) - 1], np.diff(found.offsets))
                lengths = found.ends - found.starts
                lang, ends = np.repeat(lang, lengths), np.repeat(found.ends, lengths)
                at = ends - np.repeat(np.cumsum(lengths), lengths) + np.arange(len(ends))
                for size in vocabulary.sizes:
                    inside = at + size <= ends
                    at, ends, lang = at[inside], ends[inside], lang[inside]
                    if not len(at):
                        break
                    place = _find(numbers, strings.numbers(at, at + size))
                    total += np.bincount(lang * (len(numbers) + 1) + place, minlength=total.size).reshape(total.shape)
        lang, piece = np.nonzero(total[:, :-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang.astype(np.int32)), pa.array(piece.astype(np.int32)), pa.array(total[lang, piece])], names=["lang", "piece", "n"]
        )

    return count


def fit(labelled: DataFrame, vocabulary: str, rows: int = TRAINING_ROWS) -> Pieces:
    """Piece probabilities of each language from documents (`doc_id`, `text`, `lang`).

    Rows without text or language are left out.  The vocabulary bounds what reaches the
    driver: one count for each piece and language.
    """
    pieces = read_vocabulary(vocabulary)
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if any(n > rows for n in sizes.values()):
        share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(rows / max(n, rows) * (1 << 30)))])
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")])
    counts = labelled.select("text", "lang").mapInArrow(_piece_counts(pieces, languages), "lang int, piece int, n long")
    counts = counts.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow()
    chances = np.full((len(pieces.numbers), len(languages)), 0.5)
    chances[counts["piece"].to_numpy(), counts["lang"].to_numpy()] += counts["n"].to_numpy()
    return Pieces(pieces, languages, np.log(chances / chances.sum(axis=0)))


def _arcs(strings: Strings, starts: np.ndarray, word: np.ndarray, step: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Every piece that ends `step` bytes into a word: which of the given places it ends at, its size and its index; sorted by place."""
    found = []
    places = np.arange(len(step))
    for size in vocabulary.sizes:
        places = places[step[places] >= size]
        if not len(places):
            break
        at = starts[word[places]] + step[places] - size
        piece = _find(vocabulary.numbers, strings.numbers(at, at + size))
        hit = np.flatnonzero(piece < len(vocabulary.numbers))
        found.append((places[hit], np.full(len(hit), size), piece[hit]))
    to, size, piece = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort(to, kind="stable")
    return to[order], size[order], piece[order]


def _word_chances(strings: Strings, starts: np.ndarray, ends: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Log-probability of each word in each language: the forward sum over all its segmentations.

    All words advance together, a byte at a time.  With the longest first, those that still go on at a step are the
    first alive[step] ones, and their sums lie side by side from base[step] on.
    """
    out = np.zeros((len(starts), len(pieces.languages)))
    if not len(starts):
        return out
    order = np.argsort(starts - ends, kind="stable")
    starts, sizes = starts[order], (ends - starts)[order]
    alive = np.searchsorted(-sizes, -np.arange(sizes[0] + 1), side="right")
    base = np.append(0, np.cumsum(alive))
    forward, dropped, step = np.zeros((len(starts), len(pieces.languages))), 0, 1
    while step <= sizes[0]:
        # As many steps as fit are searched for pieces at once.
        last = max(step, int(np.searchsorted(base, base[step] + _PLACES, side="right")) - 2)
        steps = np.repeat(np.arange(step, last + 1), alive[step : last + 1])
        word = np.arange(base[step], base[last + 1]) - base[steps]
        to, size, piece = _arcs(strings, starts, word, steps, pieces.vocabulary)
        source = base[steps[to] - size] + word[to] - dropped
        # Every byte is a piece, so each place has an arc.
        first = np.searchsorted(to, np.arange(len(steps) + 1))
        forward = np.concatenate([forward, np.zeros((len(steps), forward.shape[1]))])
        for i in range(step, last + 1):
            begin, end = base[i] - base[step], base[i + 1] - base[step]
            arcs = slice(first[begin], first[end])
            sums = forward[source[arcs]] + pieces.chances[piece[arcs]]
            groups = first[begin:end] - first[begin]
            most = np.maximum.reduceat(sums, groups, axis=0)
            sums = np.exp(sums - np.repeat(most, np.diff(first[begin : end + 1]), axis=0))
            forward[base[i] - dropped : base[i + 1] - dropped] = most + np.log(np.add.reduceat(sums, groups, axis=0))
        ended = np.flatnonzero((sizes >= step) & (sizes <= last))
        out[order[ended]] = forward[base[sizes[ended]] + ended - dropped]
        step = last + 1
        needed = base[max(0, step - int(pieces.vocabulary.sizes[-1]))]
        forward, dropped = forward[needed - dropped :], needed
    return out


class _Scorer:
    """Language log-probabilities of texts; keeps those of the words it has met."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.known = np.zeros(0, np.uint64)
        self.chances = np.zeros((0, len(pieces.languages)))

    def texts(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros((len(texts), len(self.pieces.languages)))
        for block in blocks(texts):
            found = words(block)
            numbers, first, place = np.unique(found.hashes, return_index=True, return_inverse=True)
            fresh = np.flatnonzero(_find(self.known, numbers) == len(self.known)) if len(self.known) else np.arange(len(numbers))
            if len(self.known) > _KNOWN_WORDS:
                self.known, self.chances, fresh = self.known[:0], self.chances[:0], np.arange(len(numbers))
            strings = Strings(block.data, LOWER)
            for some in np.array_split(fresh, len(fresh) // 10_000 + 1):
                scores = _word_chances(strings, found.starts[first[some]], found.ends[first[some]], self.pieces)
                self.known, self.chances = np.append(self.known, numbers[some]), np.concatenate([self.chances, scores])
            order = np.argsort(self.known)
            self.known, self.chances = self.known[order], self.chances[order]
            scores = self.chances[_find(self.known, numbers)][place] if len(numbers) else self.chances[:0]
            totals = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0)])
            out[block.first : block.first + len(found.offsets) - 1] = np.diff(totals[found.offsets], axis=0)
        return out


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(text: Column, pieces: Pieces) -> Column:
    """A struct of `lang` and `score`, the share of the likeliest language among all, from 0 to 1.

    A text that is null or has no letter is `und` with score 0, as is every text if no labelled
    document was given.  Ties go to the first language in alphabetical order.
    """

    def most_likely(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(pieces)
        for texts in batches:
            scores = scorer.texts(texts)
            best = scores.argmax(axis=1)
            share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.StructArray.from_arrays([pa.array([pieces.languages[k] for k in best], pa.string()), pa.array(share)], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not pieces.languages:
        return unknown
    guess = F.arrow_udf(most_likely, "lang string, score double")(text)
    return F.when(has_letter(text), guess).otherwise(unknown)
