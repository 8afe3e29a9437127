"""Near copies among documents: an inverted join over the coordinates of MinHash signatures.

Every document's set of 5-word shingles gets a signature of 64 minima.  Two sets of
similarity 0.75 agree in a coordinate with probability 0.75, so pairs that agree in fewer than
30 of 64 coordinates are passed over (at most one true pair in a million).  A document is posted
under each coordinate-value pair.  A pair with 30 agreements must meet among the rarest
postings of both (prefix), so frequent values are never expanded (skip).  What remains is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.lake import materialize
from wattlake.llm.components import connected_components
from wattlake.llm.words import blocks, mix, shingles, words

SIMILARITY_PERCENT = 75
COORDINATES = 64
LEAST_MATCHES = 30
SETTLING_ROUNDS = 3

_RANDOM = np.random.default_rng(75)
_FLIP = _RANDOM.integers(1, 1 << 63, COORDINATES, dtype=np.uint64)
_TIMES = _RANDOM.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, joined distinct shingle numbers and their offsets, for one block of texts at a time."""
    for batch in batches:
        for block in blocks(batch["text"]):
            runs, offsets = shingles(words(block))
            sets = [np.unique(runs[i:j]) for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
            ids = batch["doc_id"].slice(block.first, len(sets))
            yield ids, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, items, offsets in _shingle_sets(batches):
        sizes = np.diff(offsets)
        some, starts = sizes > 0, offsets[:-1][sizes > 0]
        minima = np.zeros((len(starts), COORDINATES), dtype=np.uint64)
        marks = np.zeros((2, len(sizes)), dtype=np.uint64)
        if len(starts):
            for k in range(COORDINATES):
                minima[:, k] = np.minimum.reduceat((items ^ _FLIP[k]) * _TIMES[k], starts)
            marks[0, some] = np.add.reduceat(items, starts)
            marks[1, some] = np.add.reduceat(mix(items), starts)
        ends = np.concatenate([[0], np.cumsum(some * COORDINATES)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                ids,
                pa.array(sizes),
                pa.array(marks[0].view(np.int64)),
                pa.array(marks[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(minima.ravel().view(np.int64))),
            ],
            names=["doc_id", "n_shingles", "mark", "mark2", "signature"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, items, offsets in _shingle_sets(batches):
        lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(items.view(np.int64)))
        yield pa.RecordBatch.from_arrays([ids, lists], names=["doc_id", "items"])


def signatures(docs: DataFrame) -> DataFrame:
    """Set size, a 128-bit mark of the set, and the MinHash signature (empty for a text without words)."""
    return docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, mark long, mark2 long, signature array<long>"
    )


def postings(signed: DataFrame) -> DataFrame:
    """`value`, `doc_id`: the rarest shared coordinate values of each document, as many as the prefix needs.

    A signature number stands for its coordinate and value at once, since every coordinate
    scrambles the shingles differently.
    """
    every = signed.select("doc_id", F.explode("signature").alias("value"))
    shared = every.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("doc_id")
    return (
        every.join(shared, "value")
        .withColumn("place", F.row_number().over(own.orderBy("n", "value")))
        .withColumn("last", F.count("*").over(own) - LEAST_MATCHES + 1)
        .where("place <= last")
        .select("value", "doc_id")
    )


def _side(frame: DataFrame, name: str) -> DataFrame:
    """The columns of `frame` for one end of a pair: the id is called `name`, the others end in it."""
    return frame.select(*[F.col(c).alias(name if c == "doc_id" else f"{c}_{name}") for c in frame.columns])


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """`doc_id` and its whole set of shingles (`items`) for the wanted documents.

    Their number grows with the input, so they are merged with the texts rather than broadcast.
    """
    texts = docs.select("doc_id", "text").join(wanted.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
    return materialize(texts.mapInArrow(_sets, "doc_id long, items array<long>"), "shingle-sets")


def agreeing(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs (`a`, `b`) of like set sizes whose signatures match in enough coordinates."""
    marks = signed.select("doc_id", "n_shingles", "signature")
    return (
        pairs.join(_side(marks, "a"), "a")
        .join(_side(marks, "b"), "b")
        .where(f"100 * least(n_shingles_a, n_shingles_b) >= {SIMILARITY_PERCENT} * greatest(n_shingles_a, n_shingles_b)")
        .where(f"size(array_intersect(signature_a, signature_b)) >= {LEAST_MATCHES}")
        .select("a", "b")
    )


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (`a`, `b`) whose full shingle sets are similar enough."""
    return (
        pairs.join(_side(sets, "a"), "a")
        .join(_side(sets, "b"), "b")
        .withColumn("common", F.size(F.array_intersect("items_a", "items_b")))
        .where(f"100 * common >= {SIMILARITY_PERCENT} * (size(items_a) + size(items_b) - common)")
        .select("a", "b")
    )


def pairs_apart(posted: DataFrame, groups: DataFrame, signed: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that share a posting, lie in different groups and may still be similar.

    A document can only be similar to one outside its group if enough of its shingles occur
    there.  Counting those settles most members of a large group without forming a pair, and more
    once the settled ones no longer count.  A pair is formed under the smallest value that both are posted under, and no other.
    """
    placed = posted.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "value", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    split = placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = materialize(placed.join(split.select("value"), "value", "left_semi"), "split-postings")
    items = sets.join(placed.select("doc_id", "component").distinct(), "doc_id").select(
        "doc_id", "component", F.size("items").alias("n"), F.explode("items").alias("item")
    )
    for _ in range(SETTLING_ROUNDS):
        outside = items.groupBy("item").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        shared = items.join(outside.select("item"), "item", "left_semi").groupBy("doc_id", "n").agg(F.count("*").alias("shared"))
        open_docs = materialize(shared.where(f"100 * shared >= {SIMILARITY_PERCENT} * n"), "open-documents")
        items = items.join(open_docs.select("doc_id"), "doc_id", "left_semi")
    values = placed.groupBy("doc_id").agg(F.collect_list("value").alias("values"))
    placed = placed.join(open_docs.join(values, "doc_id").join(signed.select("doc_id", "signature"), "doc_id"), "doc_id")
    placed = materialize(placed, "open-postings")
    return (
        _side(placed.withColumnRenamed("value", "v"), "a")
        .join(_side(placed.withColumnRenamed("value", "v"), "b"), F.col("v_a") == F.col("v_b"))
        .where("component_a < component_b")
        .where(f"{100 + SIMILARITY_PERCENT} * least(shared_a, shared_b) >= {SIMILARITY_PERCENT} * (n_a + n_b)")
        .where("v_a = array_min(array_intersect(values_a, values_b))")
        .where(f"size(array_intersect(signature_a, signature_b)) >= {LEAST_MATCHES}")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """Group documents (`doc_id`, `text`) whose word shingles are alike, directly or through others.

    Returns `doc_id`, `n_shingles` (set size), `component_id` (smallest id of the group) and
    `kept` (whether the document is that one).  A text of one to four words has one shingle, the
    whole of it.  Texts that are null or without words are linked with nothing.  Other columns of
    `docs` are ignored; ids must be unique and not null.

    Equal sets are folded into one before any pair is formed.  Then each posting list links its
    members to its first one only; pairs of a list are formed only between members
    that those links left apart, so a large group of copies costs one link per member.
    """
    docs = docs.where("doc_id is not null")
    signed = materialize(signatures(docs), "signatures")
    marked = signed.where("n_shingles > 0")
    alike = ["n_shingles", "mark", "mark2"]
    first = marked.groupBy(*alike).agg(F.min("doc_id").alias("first"))
    members = materialize(marked.select("doc_id", *alike).join(first, alike).select("doc_id", "first"), "members")
    single = signed.join(members.where("doc_id = first").select("doc_id"), "doc_id", "left_semi")
    posted = materialize(postings(single), "postings")

    heads = posted.groupBy("value").agg(F.min("doc_id").alias("a"))
    near = posted.join(heads, "value").where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    sets = shingle_sets(docs, posted)
    links = materialize(confirmed(agreeing(near, single), sets), "near-links")
    groups = materialize(connected_components(links), "near-groups")

    late = materialize(confirmed(pairs_apart(posted, groups, single, sets), sets), "near-links")
    groups = connected_components(links.union(late))

    return (
        signed.select("doc_id", "n_shingles")
        .join(members, "doc_id", "left")
        .join(groups, F.col("first") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
