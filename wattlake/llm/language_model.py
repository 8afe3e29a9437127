"""A word language model kept as a weighted backoff automaton.

The automaton's root holds the smoothed frequency of every word.  Each word and each pair of words
that the training texts continue in the same way at least twice is a state: it has an arc for
every such next word, and a failure arc that carries the rest of the probability.  The failure arc of a pair leads to
the state of its second word, and from there to the root.  Reading a text from left to right, the last two words
are the state; each token takes its arc, or failure arcs until there is one.

The log-probability of a text is a sum over its single words, pairs and triples: each adds the weight of its arc
beyond what the shorter one gives, and of the failure arc of the state it leads to.  So the whole automaton is one
table from such a gram to a number.  It stays distributed and grows with the training texts.  Grams of texts and
table meet in buckets by their number; only the most frequent ones, a bounded few, are also sent to the tasks.

Most triples of a text occur once.  A bit map of fixed size tells most grams that the table cannot have, so that
they need not be sent to a bucket.  It never rules out one that the table has; in a larger corpus it only saves less.

Each step is stored, and the files of the steps before it are removed.  So the disk holds one step at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.lake import Scratch, materialize
from wattlake.llm.words import Block, block_hashes, blocks, mix, words

LEAST = 2
"""Pairs and triples of words that occur less often have no arc."""
FREQUENT_SHARE = 2.0**-17
"""Grams with this share of all training tokens are looked up where the text is, at most 3 * 2**17 of them; the others in buckets."""
SMOOTHING = 0.1
PRIOR = 2.0
"""Weight of the next shorter state's probabilities beside the counts of a state."""
BUCKETS = 2048
BUCKET_TOKENS = 1 << 16
"""Beyond BUCKETS times so many training tokens, there are more buckets instead of larger ones."""
TEXT_PARTS = 4
"""Texts are scored in so many parts, one after the other, so that the grams of only one part are on disk."""
MAP_BITS = 1 << 27
"""Size of the maps that tell which grams a table cannot have."""
_BITS = 21
"""Words with a share of 2**-21 of all tokens have a short number, so that three of them fit in 8 bytes on the way to a bucket."""
_END = block_hashes(np.frombuffer(b"\n", dtype=np.uint8), np.array([0]), np.array([1]))[0]
_PACKED = "bucket int, kind int, a binary, b binary, c binary, d binary, e binary"
_ARCS, _TEXTS, _TOTALS = range(3)
_SHORT, _FULL = range(2)


class Tokens(NamedTuple):
    """Words and one end per text; those of text i are hashes[offsets[i]:offsets[i + 1]]."""

    hashes: np.ndarray
    offsets: np.ndarray


def tokens(block: Block) -> Tokens:
    """The tokens of every text of a block."""
    found = words(block)
    offsets = found.offsets + np.arange(len(found.offsets))
    hashes = np.full(offsets[-1], _END)
    word = np.ones(len(hashes), dtype=bool)
    word[offsets[1:] - 1] = False
    hashes[word] = found.hashes
    return Tokens(hashes.view(np.int64), offsets)


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"], 1 << 22):
            numbers, n = np.unique(tokens(block).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(n)], names=["word", "n"])


def _key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The number of a gram from those of its context and its last word."""
    return mix(mix(context.view(np.uint64)) + word.view(np.uint64)).view(np.int64)


def _ends(found: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Where the pairs and the triples within texts end."""
    place = np.arange(len(found.hashes)) - np.repeat(found.offsets[:-1], np.diff(found.offsets))
    return np.flatnonzero(place >= 1), np.flatnonzero(place >= 2)


def _packed(buckets: int, kind: int, keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, with the columns' 8-byte values whose keys belong there."""
    bucket = (keys.view(np.uint64) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
    ends = pa.py_buffer((np.append(first, len(bucket)) * 8).astype(np.int32))
    values = [pa.Array.from_buffers(pa.binary(), len(first), [None, ends, pa.py_buffer(x[order])]) for x in columns]
    values += [pa.nulls(len(first), pa.binary())] * (5 - len(columns))
    kinds = pa.array(np.full(len(first), kind, dtype=np.int32))
    return pa.RecordBatch.from_arrays([pa.array(bucket[first]), kinds, *values], names=["bucket", "kind", *"abcde"])


def _bit_map(keys: DataFrame) -> np.ndarray:
    """A map in which the bit of every `key` is set."""
    place = F.col("key").bitwiseAND(F.lit(MAP_BITS - 1))
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    found = keys.groupBy(F.shiftright(place, 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(MAP_BITS >> 6, dtype=np.int64)
    out[found["place"].to_numpy()] = found["bits"].to_numpy()
    return out


def _possible(bit_map: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that the map surely lacks."""
    return (bit_map[(keys & (MAP_BITS - 1)) >> 6] >> (keys & 63) & 1).astype(bool)


def _joined(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches so that each has rows of one bucket and kind."""
    for batch in batches:
        group = batch["bucket"].to_numpy().astype(np.int64) * 4 + batch["kind"].to_numpy()
        edges = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)]), len(group))
        for i, j in zip(edges[:-1], edges[1:], strict=True):
            yield batch.slice(i, j - i)


def _longer(shared: Broadcast, triples: bool, buckets: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Triples or pairs as their words, with 0 before those of a pair, and their count in the block; words by short numbers if all have one.

        Those with a part that occurs too rarely are left out, as they cannot occur more often.
        """
        bit_map, common = shared.value
        for batch in batches:
            for block in blocks(batch["text"]):
                found = tokens(block)
                h, ends = found.hashes, _ends(found)[triples]
                context, shorter = h[ends - 1], h[ends]
                if triples:
                    context, shorter = _key(h[ends - 2], context), _key(context, shorter)
                some = _possible(bit_map, context) & _possible(bit_map, shorter)
                ends, context = ends[some], context[some]
                keys, at, n = np.unique(_key(context, h[ends]), return_index=True, return_counts=True)
                ends = ends[at]
                first = h[ends - 2] if triples else np.zeros(len(ends), np.int64)
                known, place = _look_up(common, h)
                short, code = known[ends - 1] & known[ends], place[ends - 1] << _BITS | place[ends]
                if triples:
                    short, code = short & known[ends - 2], code | place[ends - 2] + 1 << 2 * _BITS
                yield _packed(buckets, _SHORT, keys[short], code[short], n[short])
                yield _packed(buckets, _FULL, *(x[~short] for x in (keys, first, h[ends - 1], h[ends], n)))

    return pack


def _repeated(shared: Broadcast):
    def read(rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """First, second and third word, and the count."""
        if rows["kind"][0].as_py() == _FULL:
            return tuple(_joined(rows[c]) for c in "abcd")
        common, code = shared.value[1], _joined(rows["a"]).view(np.uint64)
        first, second, third = ((code >> np.uint64(k * _BITS)).astype(np.int64) for k in (2, 1, 0))
        last = (1 << _BITS) - 1
        return np.where(first > 0, common[first - 1], 0), common[second & last], common[third & last], _joined(rows["b"])

    def counted(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        first, second, third, n = map(np.concatenate, zip(*held, strict=True))
        triple = first != 0
        context = np.where(triple, _key(first, second), second)
        keys, at, place = np.unique(_key(context, third), return_index=True, return_inverse=True)
        n = np.bincount(place, n, len(keys)).astype(np.int64)
        keys, at, n = keys[n >= LEAST], at[n >= LEAST], n[n >= LEAST]
        shorter = np.where(triple[at], _key(second[at], third[at]), third[at])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, context[at], shorter, n)], names=["key", "context", "shorter", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs or triples that occur at least LEAST times, with the numbers of their context and of the gram without its first word."""
        bucket, held = None, []
        for rows in _slices(batches):
            if held and rows["bucket"][0].as_py() != bucket:
                yield counted(held)
                held = []
            bucket = rows["bucket"][0].as_py()
            held.append(read(rows))
        if held:
            yield counted(held)

    return count


class Model(NamedTuple):
    """What each gram adds: `key`, `n`, `base` (a word's own log10 frequency above that of an unseen word) and `more`; and the totals."""

    grams: DataFrame
    train_tokens: int
    distinct: int

    @property
    def unseen(self) -> float:
        """The log10 probability of a word that no training text has."""
        return float(np.log10(SMOOTHING) - np.log10(self.train_tokens + SMOOTHING * (self.distinct + 1)))

    @property
    def buckets(self) -> int:
        return max(BUCKETS, self.train_tokens // BUCKET_TOKENS)


def _level(grams: DataFrame, shorter: DataFrame, kept: Scratch) -> tuple[DataFrame, DataFrame]:
    """Arcs (`key`, `n`, `chance`, `more`) and failure arcs (`key`, `more`) of the states whose failure arcs lead to `shorter`."""
    below = shorter.select(F.col("key").alias("shorter"), F.col("chance").alias("below"))
    # Each text has an end, so a state is continued as often as it occurs.
    total = shorter.select(F.col("key").alias("context"), F.col("n").alias("total"))
    with Scratch(kept.spark) as scratch:
        arcs = scratch.store(grams.join(below, "shorter").drop("shorter").join(total, "context"), "arcs")
        states = arcs.groupBy("context").agg(F.max("total").alias("total"), F.sum("n").alias("taken"), F.sum("below").alias("below"))
        rest = (F.col("total") - F.col("taken")) / F.greatest(1 - F.col("below"), F.lit(1e-9))
        states = kept.store(states.select("context", F.log10((rest + PRIOR) / (F.col("total") + PRIOR)).alias("failure")), "states")
        chance = (F.col("n") + PRIOR * F.col("below")) / (F.col("total") + PRIOR)
        more = F.log10(chance) - F.log10("below") - F.col("failure")
        arcs = kept.store(arcs.join(states, "context").select("key", "n", chance.alias("chance"), more.alias("more")), "weighted-arcs")
    return arcs, states.select(F.col("context").alias("key"), F.col("failure").alias("more"))


def fit(texts: DataFrame) -> Model:
    """Learn from the column `text` of every row; a null text counts as an empty one."""
    texts = texts.select("text")
    with Scratch(texts.sparkSession) as kept:
        return _fit(texts, kept)


def _fit(texts: DataFrame, kept: Scratch) -> Model:
    counts = kept.store(texts.mapInArrow(_token_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "token-counts")
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    model = Model(counts, total, distinct)

    chance = (F.col("n") + SMOOTHING) / (total + SMOOTHING * (distinct + 1))
    single = counts.select(F.col("word").alias("key"), "n", chance.alias("chance"))
    common = single.where(F.col("n") >= max(LEAST, total * 2.0**-_BITS)).select("key").toArrow().sort_by("key")["key"].to_numpy()

    def level(shorter: DataFrame, triples: bool) -> tuple[DataFrame, DataFrame]:
        shared = kept.spark.sparkContext.broadcast((_bit_map(shorter.where(F.col("n") >= LEAST)), common))
        packed = texts.mapInArrow(_longer(shared, triples, model.buckets), _PACKED).repartition("bucket").sortWithinPartitions("bucket", "kind")
        with Scratch(kept.spark) as scratch:
            grams = scratch.store(packed.mapInArrow(_repeated(shared), "key long, context long, shorter long, n long"), "grams")
            return _level(grams, shorter, kept)

    pairs, words_left = level(single, False)
    triples, pairs_left = level(pairs, True)
    none = F.lit(0.0)
    parts = single.select("key", "n", (F.log10("chance") - model.unseen).alias("base"), none.alias("more"))
    parts = parts.union(pairs.select("key", "n", none, "more"))
    for left in (words_left, pairs_left):
        parts = parts.union(left.select("key", F.lit(0), none, "more"))
    parts = parts.groupBy("key").agg(F.max("n").alias("n"), F.sum("base").alias("base"), F.sum("more").alias("more"))
    # Triples are no states, so each has its arc alone.
    return model._replace(grams=materialize(parts.union(triples.select("key", "n", none, "more")), "language-model"))


def _sums(docs: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Sums of each document."""
    docs, place = np.unique(docs, return_inverse=True)
    sums = [pa.array(np.bincount(place, x, len(docs)).astype(np.float64)) for x in columns]
    return pa.RecordBatch.from_arrays([pa.array(docs), *sums], names=["doc_id", "n_tokens", "n_known", "base", "more"])


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted numbers are among the sorted keys, and where."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=bool), np.zeros(len(wanted), dtype=np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, at


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the grams of texts add, from rows sorted by bucket with the model's own first."""
    bucket, parts, table = None, [], None
    held: list[tuple[np.ndarray, ...]] = []
    size = 0
    for rows in _slices(batches):
        if rows["bucket"][0].as_py() != bucket:
            bucket, parts, table = rows["bucket"][0].as_py(), [], None
        kind, keys = rows["kind"][0].as_py(), _joined(rows["a"])
        if kind == _ARCS:
            parts.append((keys, _joined(rows["b"], np.float64), _joined(rows["c"], np.float64)))
            continue
        if kind == _TOTALS:
            held.append((keys, *(_joined(rows[c], np.float64) for c in "bcde")))
        else:
            if table is None:
                table = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64), np.zeros(0), np.zeros(0)]
                order = np.argsort(table[0])
                table = [x[order] for x in table]
            found, at = _look_up(table[0], keys)
            at, base = at[found], table[1][at[found]]
            held.append((_joined(rows["b"])[found], np.zeros(len(at)), (base > 0).astype(np.float64), base, table[2][at]))
        size += len(held[-1][0])
        if size > 1 << 21:
            yield _sums(*map(np.concatenate, zip(*held, strict=True)))
            held, size = [], 0
    if held:
        yield _sums(*map(np.concatenate, zip(*held, strict=True)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score whole texts (`doc_id`, `text`) under the automaton and under its root alone.

    Returns `doc_id`, `n_tokens` (words and one end), `n_known` (tokens seen in training), `base_score`
    (smoothed word frequencies) and `score` (the automaton), both log10 probabilities of the text.  A null text
    counts as an empty one, which has only its end.  Ids must be unique and not null; other columns are ignored.
    """
    buckets = model.buckets
    frequent = model.grams.where(F.col("n") >= FREQUENT_SHARE * model.train_tokens).select("key", "base", "more").toArrow().sort_by("key")
    rare = model.grams.where(F.col("n") < FREQUENT_SHARE * model.train_tokens)
    # The tables outgrow a closure, so tasks share one copy on each executor.
    shared = docs.sparkSession.sparkContext.broadcast([*(frequent[c].to_numpy() for c in ("key", "base", "more")), _bit_map(rare)])

    def arcs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, base, more = (batch[c].to_numpy() for c in ("key", "base", "more"))
            yield _packed(buckets, _ARCS, keys, keys, base, more)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, base, more, bit_map = shared.value
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for block in blocks(batch["text"]):
                found = tokens(block)
                h, sizes = found.hashes, np.diff(found.offsets)
                docs = ids[block.first : block.first + len(sizes)]
                row = np.repeat(np.arange(len(sizes)), sizes)
                two, three = _ends(found)
                pairs = np.zeros(len(h), dtype=np.int64)
                pairs[two] = _key(h[two - 1], h[two])
                totals = np.zeros((3, len(sizes)))
                for keys, owner in ((h, row), (pairs[two], row[two]), (_key(pairs[three - 1], h[three]), row[three])):
                    here, at = _look_up(known, keys)
                    at, mine = at[here], owner[here]
                    for total, x in zip(totals, (base[at] > 0, base[at], more[at]), strict=True):
                        total += np.bincount(mine, x, len(sizes))
                    there = ~here & _possible(bit_map, keys)
                    yield _packed(buckets, _TEXTS, keys[there], keys[there], docs[owner[there]])
                yield _packed(buckets, _TOTALS, docs, docs, sizes.astype(np.float64), *totals)

    sums = []
    for part in range(TEXT_PARTS):
        with Scratch(docs.sparkSession):
            texts = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(TEXT_PARTS)) == part).where("doc_id is not null").select("doc_id", "text")
            packed = rare.mapInArrow(arcs, _PACKED).union(texts.mapInArrow(grams, _PACKED))
            packed = packed.repartition("bucket").sortWithinPartitions("bucket", "kind")
            found = packed.mapInArrow(_met, "doc_id long, n_tokens double, n_known double, base double, more double").groupBy("doc_id")
            sums.append(materialize(found.agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "more")]), "text-scores"))
    base_score = F.col("n_tokens") * model.unseen + F.col("base")
    return reduce(DataFrame.union, sums).select(
        "doc_id",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("n_known").cast("long").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("more")).alias("score"),
    )
