"""Pack documents into as few training sequences as possible by best-two-fit.

A sequence is filled greedily with the longest pieces that fit.  If room is left, its smallest
piece is replaced by two unpacked ones that fill the larger gap better.  Only lengths matter for this,
and there are no more of them than tokens in a sequence.  So the plan is made once from how many pieces each
length has: a pattern of lengths is repeated for as long as its pieces last.  Every piece then
finds its place from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.lake import materialize
from wattlake.llm.token_ids import encoded, pieces

SEQUENCE_TOKENS = 4096
END_ID = 1


def _pieces(path: str, longest: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(longest + 1, dtype=np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            for block in encoded(batch["text"], path, end_id):
                doc, start, length = pieces(np.diff(block.offsets), longest)
                at = block.offsets[doc] + start
                data = memoryview(block.ids.astype("<u4").tobytes())
                crc = [zlib.crc32(data[4 * i : 4 * j]) for i, j in zip(at.tolist(), (at + length).tolist(), strict=True)]
                order = np.argsort(length, kind="stable")
                count = np.bincount(length, minlength=longest + 1)
                number = np.empty(len(length), dtype=np.int64)
                number[order] = np.arange(len(length)) - (np.cumsum(count) - count)[length[order]]
                number += seen[length]
                seen += count
                columns = {
                    "doc_id": batch["doc_id"].slice(block.first).take(pa.array(doc)),
                    "piece": pa.array((start // longest).astype(np.int32)),
                    "start": pa.array(start),
                    "length": pa.array(length),
                    "ids_crc32": pa.array(crc, pa.int64()),
                    "part": pa.array(np.full(len(doc), part, dtype=np.int32)),
                    "number": pa.array(number),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return cut


def fill(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how often to repeat each, for counts[length] pieces; the last length is the capacity."""
    left, capacity, patterns = counts.astype(np.int64).copy(), len(counts) - 1, []
    left[0] = 0
    lengths = np.arange(len(left))

    def largest() -> np.ndarray:
        """For each room, the longest piece left that fits; 0 if none does."""
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))

    while (fits := largest())[capacity]:
        pattern, room = [], capacity
        while length := int(fits[room]):
            pattern.append(length)
            room -= length
            left[length] -= 1
            if not left[length]:
                fits = largest()
        if room:
            small = pattern[-1]
            gap = room + small
            longer = np.flatnonzero(left[: gap + 1])
            other = fits[np.minimum(gap - longer, longer)]
            # A pair of equal lengths needs two pieces; otherwise the next shorter one is taken.
            single = (other == longer) & (left[longer] < 2)
            other[single] = fits[longer[single] - 1]
            both = np.where(other > 0, longer + other, 0)
            if len(both) and both.max() > small:
                best = int(both.argmax())
                pattern[-1:] = [int(longer[best]), int(other[best])]
                left[small] += 1
                left[longer[best]] -= 1
                left[other[best]] -= 1
        times = 1 + min(int(left[length]) // n for length, n in Counter(pattern).items())
        for length in pattern:
            left[length] -= times - 1
        patterns.append((pattern, times))
    return patterns


def _places(patterns: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """Runs of pieces in the order of length and number: first number, first sequence and offset of each."""
    used, rows, sequence = Counter(), [], 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    rows = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return tuple(rows.T)


def pack(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Place every document (`doc_id`, `text`) in sequences of at most `tokens` ids.

    A document is its ids and the end id; only longer ones than a sequence are cut.  Returns a row for
    each piece: `doc_id`, `piece`, `start`, `length`, `ids_crc32` (of its ids as little-endian 32-bit numbers),
    `sequence_id` and `offset` in it.  A null text counts as empty.  `tokenizer` is a file that every executor can read.
    Repeated rows are packed each; other columns are ignored.
    """
    fields = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long"
    cut = materialize(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer, tokens, end_id), fields), "pieces")
    sizes = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = materialize(sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-lengths")
    counts = np.zeros(tokens + 1, dtype=np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    lengths, numbers, sequences, offsets = _places(fill(counts))
    starts = np.searchsorted(lengths, np.arange(tokens + 2))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(), number.to_numpy()
        at = np.empty(len(length), dtype=np.int64)
        order = np.argsort(length, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
            if len(rows):
                low, high = starts[length[rows[0]]], starts[length[rows[0]] + 1]
                at[rows] = low + np.searchsorted(numbers[low:high], number[rows], side="right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[at] + number - numbers[at]), pa.array(offsets[at])], ["sequence_id", "offset"])

    placed = cut.join(sizes.select("length", "part", "before"), ["length", "part"])
    placed = placed.withColumn("place", place("length", F.col("before") + F.col("number")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
