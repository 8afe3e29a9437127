"""Packed token-id matrices, ready for training: one row of ids per sequence.

Each task packs the documents it reads, a few million tokens at a time, so ids never move
between machines and memory stays bounded.  Pieces are placed longest first, each into the open row with the least
sufficient room, which a segment tree over the room sizes finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.token_ids import encoded, pieces

ROW_TOKENS = 4096
END_ID = 1
PAD_ID = 0
BUFFER_TOKENS = 1 << 22


class _Rooms:
    """A segment tree over room sizes that finds the smallest one at or above a length with an open row."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(largest + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the room and the row that fit best."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and offset of each piece by best-fit-decreasing."""
    rooms, rows = _Rooms(capacity), 0
    row, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = rooms.take(length)
        if not found:
            found, rows = (capacity, rows), rows + 1
        row[i], offset[i] = found[1], capacity - found[0]
        rooms.put(found[0] - length, found[1])
    return row, offset


def _matrix(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], capacity: int, pad_id: int) -> pa.RecordBatch:
    """Pack documents given as ids, offsets and doc_ids."""
    ids = np.concatenate([p[0] for p in parts])
    sizes = np.concatenate([np.diff(p[1]) for p in parts])
    docs = np.concatenate([p[2] for p in parts])
    doc, start, length = pieces(sizes, capacity)
    row, offset = best_fit(length, capacity)
    order = np.lexsort((offset, row))
    doc, start, length, row, offset = doc[order], start[order], length[order], row[order], offset[order]
    n = int(row.max()) + 1
    matrix, positions = np.full(n * capacity, pad_id, dtype="<u4"), np.zeros(n * capacity, dtype="<u4")
    steps = np.arange(capacity, dtype="<u4")
    source = (np.cumsum(sizes) - sizes)[doc] + start
    for to, at, size in zip((row * capacity + offset).tolist(), source.tolist(), length.tolist(), strict=True):
        matrix[to : to + size] = ids[at : at + size]
        positions[to : to + size] = steps[:size]
    count = np.bincount(row, minlength=n)
    ends = np.append(0, np.cumsum(count)).astype(np.int32)
    lists = lambda x, offsets=ends: pa.ListArray.from_arrays(pa.array(offsets), pa.array(x))
    # A row's segment lengths are summed up from 0, so it has one more entry than segments.
    sums = np.insert(offset + length, ends[:-1], 0).astype(np.int32)
    wide = lambda x: pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * capacity), n, [None, pa.py_buffer(x)]).cast(pa.binary())
    columns = {
        "doc_ids": lists(docs[doc]),
        "starts": lists(start),
        "cu_seqlens": lists(sums, ends + np.arange(n + 1, dtype=np.int32)),
        "input_ids": wide(matrix),
        "position_ids": wide(positions),
    }
    return pa.RecordBatch.from_pydict(columns)


def token_matrices(docs: DataFrame, tokenizer: str, tokens: int = ROW_TOKENS, end_id: int = END_ID, pad_id: int = PAD_ID) -> DataFrame:
    """Whole documents (`doc_id`, `text`) as rows of exactly `tokens` ids; longer ones continue in other rows.

    Returns `sequence_id` (unique, with gaps), `doc_ids` and `starts` (the document of each segment and how many of its ids
    come before), `cu_seqlens` (segment lengths summed up from 0), and `input_ids` and `position_ids`: little-endian
    unsigned 32-bit numbers, for `np.frombuffer(x, "<u4")`.  Positions restart at 0 with each segment.  Room after the last
    segment holds `pad_id`.  A null text counts as empty: it has only the end id.  Rows without an id are left out.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for block in encoded(batch["text"], tokenizer, end_id):
                held.append((block.ids, block.offsets, ids[block.first : block.first + len(block.offsets) - 1]))
                size += len(block.ids)
                if size >= BUFFER_TOKENS:
                    yield _matrix(held, tokens, pad_id)
                    held, size = [], 0
        if held:
            yield _matrix(held, tokens, pad_id)

    fields = "doc_ids array<long>, starts array<long>, cu_seqlens array<int>, input_ids binary, position_ids binary"
    rows = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(packed, fields)
    return rows.select(F.monotonically_increasing_id().alias("sequence_id"), "*")
