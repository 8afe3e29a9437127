"""Exact repeats: remove every byte covered by a 100-byte string that also starts earlier in the corpus.

Windows.  Every 100-byte window of a text is filed under a number that depends on its bytes
alone: the smallest hash of the 24-byte strings in it.  Neighbouring windows mostly share
it, so a text becomes a few dozen stretches, and equal windows always meet under one number.
Only numbers that occur twice are looked at again, or once if the stretch may repeat itself, and
equal stretches are folded into their first copy.

Transform.  The different stretches under a number are joined into one text whose
Burrows-Wheeler transform is extended backwards, all intervals of one length at a time.  That
finds common prefixes by increasing length and stops at the minimum length, where each
interval left is one repeated window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.lake import materialize
from wattlake.llm.words import Block, block_hashes, blocks

LENGTH = 100
SEED = 24
FOLD = 20_000
"""A number with more different stretches than one task should transform has its windows matched by hash, in many tasks."""
TRANSFORM_BYTES = 1 << 18
MARGIN = 16
"""Sorting settles prefixes up to about this many bytes short of the full length; the transform does the rest."""


def _stretches(block: Block) -> tuple[np.ndarray, ...]:
    """Text index, first window, number of windows, filing number and content number of each stretch, and whether it may repeat itself."""
    sizes = np.diff(block.offsets)
    n = len(block.data)
    if not (sizes >= LENGTH).any():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    seeds = block_hashes(block.data, np.arange(n - SEED + 1), np.arange(SEED, n + 1))
    low, span, width = seeds, 1, LENGTH - SEED + 1
    while span * 2 <= width:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    low = np.minimum(low[: n - LENGTH + 1], low[width - span :][: n - LENGTH + 1])
    owner = np.repeat(np.arange(len(sizes)), sizes)[: len(low)]
    whole = np.arange(len(low)) + LENGTH <= block.offsets[owner + 1]
    new = np.ones(len(low), dtype=bool)
    new[1:] = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(new)
    # Periodic text keeps one number for long; such a stretch is cut so that none exceeds `width` windows.
    runs = np.diff(np.append(starts, len(low)))
    cuts = -(-runs // width)
    piece = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    starts, runs = np.repeat(starts, cuts) + piece * width, np.minimum(np.repeat(runs, cuts) - piece * width, width)
    starts, runs = starts[whole[starts]], runs[whole[starts]]
    content = block_hashes(block.data, starts, starts + runs + LENGTH - 1)
    # Equal windows hold the smallest string at the same distance, so a stretch that repeats itself has it at two places:
    # the leftmost is in its first window, the rightmost in its last.
    number, ends = low[starts], starts + runs - 1
    left, right = ends + width, starts
    for k in range(width):
        left = np.where(seeds[starts + width - 1 - k] == number, starts + width - 1 - k, left)
        right = np.where(seeds[ends + k] == number, ends + k, right)
    return owner[starts], starts - block.offsets[owner[starts]], runs, number, content, left < right


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            text, start, windows, number, content, periodic = _stretches(block)
            ids = batch["doc_id"].slice(block.first).take(pa.array(text))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(number.view(np.int64)),
                    pa.array(content.view(np.int64)),
                    ids,
                    pa.array(start),
                    pa.array(windows.astype(np.int32)),
                    pa.array(periodic),
                ],
                names=["number", "content", "doc_id", "start", "windows", "periodic"],
            )


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filing number of each stretch; twice if the stretch may repeat itself."""
    for batch in batches:
        for block in blocks(batch["text"]):
            *_, number, _, periodic = _stretches(block)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(number.view(np.int64), 1 + periodic))], names=["number"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each stretch listed beside its text."""
    for batch in batches:
        for text, doc_id, parts in zip(batch["text"], batch["doc_id"], batch["parts"], strict=True):
            data, parts = text.as_buffer(), parts.values
            starts, windows = parts.field("start"), parts.field("windows")
            cut = [data[s : s + w + LENGTH - 1].to_pybytes() for s, w in zip(starts.to_pylist(), windows.to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [parts.field("number"), pa.array([doc_id.as_py()] * len(cut), pa.int64()), starts, windows, pa.array(cut, pa.binary())],
                names=["number", "doc_id", "start", "windows", "bytes"],
            )


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and each key's place among the different ones."""
    order = np.argsort(keys)
    keys = keys[order]
    ranks = np.empty(len(keys), dtype=np.uint64)
    ranks[order] = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
    return order, ranks


def repeated_windows(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a cyclic text in the order of its rotations, and for each the number of its interval.

    Two positions share an interval if and only if the `length` (at least 8) bytes from there are equal.
    """
    n, depth = len(data), 8
    keys = np.zeros(n, dtype=np.uint64)
    for k in range(depth):
        keys = keys << np.uint64(8) | np.roll(data, -k)
    order, ranks = _ranks(keys)
    compared = [(depth, ranks)]
    bits = np.uint64(n.bit_length())
    # Sorting by ranks from here, one and two depths on trebles the depth; longer texts double it.
    steps = 3 if 3 * n.bit_length() <= 64 else 2
    while depth < length:
        keys = ranks
        for k in range(1, steps):
            keys = keys << bits | np.roll(ranks, -k * depth)
        order, ranks = _ranks(keys)
        depth *= steps
        compared.append((depth, ranks))
    transform = data[order - 1]
    follows = np.argsort(transform, kind="stable").astype(np.int32)
    # The ranks already tell the intervals of a shorter prefix; each step then adds one byte in front.
    new, start = np.zeros(n, dtype=bool), 0
    new[0] = True
    for depth, ranks in reversed(compared):
        while start + depth <= length - MARGIN or not start and depth <= length:
            part = np.roll(ranks, -start)[order]
            new[1:] |= part[1:] != part[:-1]
            start += depth
    left = np.flatnonzero(~new)
    for _ in range(start, length):
        interval = np.cumsum(new, dtype=np.int32)
        ends = interval[follows[left - 1]] != interval[follows[left]]
        new[left[ends]] = True
        left = left[~ends]
    return order, np.cumsum(new)


def _later(rows: pa.Table) -> pa.RecordBatch:
    """Windows of the given stretches that start earlier in another, or earlier in the same one."""
    data = np.frombuffer(b"".join(rows["bytes"].to_pylist()), dtype=np.uint8)
    sizes = rows["windows"].to_numpy() + LENGTH - 1
    begin = np.cumsum(sizes) - sizes
    docs, starts, windows = (rows[c].to_numpy() for c in ("doc_id", "start", "windows"))
    at, interval = repeated_windows(data)
    row = np.searchsorted(begin, at, side="right") - 1
    inside = at - begin[row] < windows[row]
    at, interval, row = at[inside], interval[inside], row[inside]
    start = starts[row] + at - begin[row]
    several = np.bincount(interval)[interval] > 1
    interval, row, start = interval[several], row[several], start[several]
    order = np.lexsort((start, docs[row], interval))
    interval, doc, start = interval[order], docs[row][order], start[order]
    later = np.append(False, interval[1:] == interval[:-1])[: len(interval)]
    return pa.RecordBatch.from_arrays(_runs(doc[later], start[later]), names=["doc_id", "start", "windows"])


def _runs(doc: np.ndarray, start: np.ndarray) -> list[pa.Array]:
    """Join neighbouring window starts of a document into runs."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))[: len(doc)])
    return [pa.array(doc[new]), pa.array(start[new]), pa.array(np.diff(np.append(new, len(doc))).astype(np.int32))]


def _transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare stretches sorted by number, taking whole numbers together up to TRANSFORM_BYTES."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        numbers = batch["number"].to_numpy()
        edges = np.append(np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])), len(numbers))
        if held and held[-1]["number"][-1].as_py() == numbers[0]:
            edges = edges[1:]
            held.append(batch.slice(0, edges[0]))
        lengths = np.append(0, np.cumsum(batch["windows"].to_numpy() + LENGTH - 1))
        for i, j in zip(edges[:-1], edges[1:], strict=True):
            if size > TRANSFORM_BYTES:
                yield _later(pa.Table.from_batches(held))
                held, size = [], 0
            held.append(batch.slice(i, j - i))
            size += lengths[j] - lengths[i]
    if held:
        yield _later(pa.Table.from_batches(held))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the given stretches as a 128-bit content number with its place."""
    for batch in batches:
        windows = batch["windows"].to_numpy().astype(np.int64)
        for first in range(0, len(windows), 1000):
            part = batch.slice(first, 1000)
            n = windows[first : first + 1000]
            data = np.frombuffer(b"".join(part["bytes"].to_pylist()), dtype=np.uint8)
            row = np.repeat(np.arange(len(n)), n)
            step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            at = step + (np.cumsum(n + LENGTH - 1) - n - LENGTH + 1)[row]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(block_hashes(data, at, at + LENGTH).view(np.int64)),
                    pa.array(block_hashes(data[::-1], len(data) - at - LENGTH, len(data) - at).view(np.int64)),
                    part["doc_id"].take(pa.array(row)),
                    pa.array(part["start"].to_numpy()[row] + step),
                ],
                names=["window", "window2", "doc_id", "start"],
            )


def repeated_parts(docs: DataFrame) -> DataFrame:
    """`doc_id`, `start`, `windows`: runs of 100-byte windows that also start earlier in the corpus.

    Earlier means in a document of smaller id, or further left in the same one.  `start` counts
    bytes from 0; the bytes to remove are those from `start` on, `windows` + 99 of them.
    """
    texts = docs.where("doc_id is not null").where("octet_length(text) >= 100").select("doc_id", "text")
    twice = texts.mapInArrow(_numbers, "number long").groupBy("number").agg(F.count("*").alias("n")).where("n > 1")
    filed = texts.mapInArrow(_filed, "number long, content long, doc_id long, start long, windows int, periodic boolean")
    filed = materialize(filed.join(twice.select("number").hint("shuffle_hash"), "number", "left_semi"), "stretches")

    content = ["number", "content", "windows"]
    first = filed.groupBy(*content, "periodic").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    first = materialize(first.select(*content, "periodic", "first.*"), "first-stretches")
    copies = filed.join(first.select(*content, F.struct("doc_id", "start").alias("first")), content)
    copies = copies.where("struct(doc_id, start) <> first").select("doc_id", "start", "windows")

    spread = first.groupBy("number").agg(F.count("*").alias("n"), F.max("periodic").alias("periodic"))
    parts = first.drop("periodic").join(spread.where("n > 1 or periodic"), "number").select(
        "doc_id", F.struct("number", "start", "windows", (F.col("n") > FOLD).alias("hot")).alias("part")
    )
    parts = parts.groupBy("doc_id").agg(F.collect_list("part").alias("parts"))
    cut = texts.join(parts, "doc_id").select("doc_id", F.encode("text", "UTF-8").alias("text"), "parts")
    cut = materialize(cut.mapInArrow(_slices, "number long, doc_id long, start long, windows int, bytes binary"), "stretch-bytes")

    hot = spread.where(f"n > {FOLD}").select("number")
    place = "doc_id long, start long, windows int"
    compared = cut.join(hot, "number", "left_anti").repartition("number").sortWithinPartitions("number")
    compared = compared.mapInArrow(_transformed, place)
    windows = cut.join(hot, "number", "left_semi").mapInArrow(_windows, "window long, window2 long, doc_id long, start long")
    earliest = windows.groupBy("window", "window2").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    repeated = windows.join(earliest.where("n > 1"), ["window", "window2"]).where("struct(doc_id, start) <> first")
    return copies.union(compared).union(repeated.select("doc_id", "start", F.lit(1).alias("windows")))


def _without(text: pa.Scalar, parts: pa.Scalar) -> tuple[bytes, bytes, int]:
    """The bytes of a text, those left without its repeated parts, and the number of runs removed."""
    data = text.as_buffer().to_pybytes() if text.is_valid else b""
    kept, spans, end, last = [], 0, 0, -1
    for start, windows in sorted((p["start"], p["windows"]) for p in parts.as_py() or ()):
        if start > last:
            kept.append(data[end:start])
            spans += 1
        end = last = max(last, start + windows + LENGTH - 1)
    return data, b"".join(kept) + data[end:], spans


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, parts in zip(batch["text"], batch["parts"], strict=True):
            data, kept, spans = _without(text, parts)
            rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def _parts_per_text(docs: DataFrame) -> DataFrame:
    return repeated_parts(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("parts"))


def with_texts_cut(docs: DataFrame) -> DataFrame:
    """The documents with their repeated bytes removed from `text`, and all their columns.

    The same bytes go as in `without_repeats`, and a character that a cut splits goes as a whole.  Texts without repeats are unchanged,
    null ones too.  The texts are joined once with the places to cut.
    """

    @F.arrow_udf("string")
    def left(text: pa.Array, parts: pa.Array) -> pa.Array:
        cut = lambda t, p: _without(t, p)[1].decode(errors="ignore") if p.is_valid and t.is_valid else t.as_py()
        return pa.array([cut(t, p) for t, p in zip(text, parts, strict=True)], pa.string())

    own = "parts"
    while own in docs.columns:
        own += "_"
    joined = docs.join(_parts_per_text(docs).withColumnRenamed("parts", own), "doc_id", "left")
    return joined.withColumn("text", left("text", own)).select(docs.columns)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document (`doc_id`, `text`): what is left once repeated bytes are removed.

    Returns `doc_id`, `n_bytes`, `n_removed`, `n_spans` (maximal removed runs), `kept_sha256` (of the
    remaining bytes joined) and `kept`, these bytes as text, where a character that a cut splits is left out.
    Texts count as UTF-8 bytes, a null text as empty; texts under 100 bytes stay whole.  Repeats are
    judged on the input, not on what is left.  Ids must be unique and not null; other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.encode("text", "UTF-8").alias("text"))
    return texts.join(_parts_per_text(docs), "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"
    )
