"""Benchmark passages inside documents, found by greedy string tiling.

Runs of five words shared with a benchmark item are the seeds.  Where a document has some, its
seeded words and the item are tiled: the longest run of words that both still have free is marked
in both, then the next longest, down to five words.  Since tiles may lie in any order,
a passage whose sentences were rearranged is still covered.  A document is contaminated by an item if
its tiles cover enough of the item's words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.words import SHINGLE_WORDS, blocks, mix, words

LEAST_COVERAGE = 0.5
BENCHMARK_BYTES = 16 << 20
"""Benchmark text that is compared at a time; a larger benchmark takes several passes over the documents."""


def _fingerprints(sequence: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin numbers of all runs of `size` words, by doubling."""
    out, length = sequence, 1
    while length * 2 <= size:
        out, length = mix(out[:-length] * np.uint64(3) + out[length:]), length * 2
    rest = size - length
    return mix(out[: len(out) - rest] * np.uint64(5) + out[rest:]) if rest else out


def _free_runs(sequence: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of `size` unmarked words start, and their numbers."""
    marked = np.append(0, np.cumsum(~free))
    starts = np.flatnonzero(marked[size:] == marked[:-size])
    return starts, _fingerprints(sequence, size)[starts]


def tile(text: np.ndarray, item: np.ndarray, least: int = SHINGLE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in text, start in item, words) of two sequences of word numbers.

    Each tile is the longest match of unmarked words at its time; among equals the first in the text, then in the item,
    is taken.  A match contains all shorter ones, so the next length is found by halving a range.  Tiles can't
    have many different lengths, as these add up to the item's at most.
    """
    free_text, free_item = np.ones(len(text), bool), np.ones(len(item), bool)
    tiles, longest = [], min(len(text), len(item))
    while longest >= least:
        low, high, runs = least - 1, longest, None
        while low < high:
            size = (low + high + 1) // 2
            (starts, numbers), (places, wanted) = _free_runs(text, free_text, size), _free_runs(item, free_item, size)
            shared = np.isin(numbers, wanted)
            if shared.any():
                low, runs = size, (starts[shared], numbers[shared], places, wanted)
            else:
                high = size - 1
        if runs is None:
            break
        starts, numbers, places, wanted = runs
        found = defaultdict(list)
        for j, number in zip(places[::-1].tolist(), wanted[::-1].tolist(), strict=True):
            found[number].append(j)
        for i, number in zip(starts.tolist(), numbers.tolist(), strict=True):
            # New marks are as long as the run, so they cover one of its ends if they touch it.
            if not (free_text[i] and free_text[i + low - 1]):
                continue
            left = found[number]
            while left:
                j = left.pop()
                if free_item[j] and free_item[j + low - 1]:
                    free_text[i : i + low] = free_item[j : j + low] = False
                    tiles.append((i, j, low))
                    break
        longest = low - 1
    return tiles


def _tiled(items: list[tuple[int, np.ndarray]]):
    """Tile documents against the items (id, word numbers)."""
    seeds = [np.unique(_fingerprints(numbers, SHINGLE_WORDS)) for _, numbers in items]
    order = np.argsort(np.concatenate(seeds), kind="stable")
    owners = np.repeat(np.arange(len(items)), [len(s) for s in seeds])[order]
    seeds = np.concatenate(seeds)[order]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in blocks(batch["text"]):
                found = words(block)
                if len(found.hashes) < SHINGLE_WORDS:
                    continue
                runs = _fingerprints(found.hashes, SHINGLE_WORDS)
                low, high = np.searchsorted(seeds, runs, "left"), np.searchsorted(seeds, runs, "right")
                hits = np.flatnonzero(high > low)
                text = np.searchsorted(found.offsets, hits, side="right") - 1
                within = hits + SHINGLE_WORDS <= found.offsets[text + 1]
                near = defaultdict(list)
                for i, doc in zip(hits[within].tolist(), text[within].tolist(), strict=True):
                    for owner in set(owners[low[i] : high[i]].tolist()):
                        near[doc, owner].append(i)
                for (doc, owner), starts in near.items():
                    item_id, item = items[owner]
                    seeded = np.unique(np.add.outer(starts, np.arange(SHINGLE_WORDS)))
                    # A different number at each break keeps tiles from crossing it.
                    breaks = np.flatnonzero(np.diff(seeded) > 1) + 1
                    part = np.insert(found.hashes[seeded], breaks, np.arange(1, len(breaks) + 1, dtype=np.uint64))
                    tiles = tile(part, item)
                    rows.append((batch["doc_id"][block.first + doc].as_py(), item_id, len(tiles), sum(t[2] for t in tiles) / len(item)))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = (pa.int64(), pa.int64(), pa.int32(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "item_id", "tiles", "coverage"]
            )

    return compare


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """Pairs of a document (`doc_id`, `text`) and a benchmark item (`item_id`, `text`) that it contains.

    Returns `doc_id`, `item_id`, `tiles` (their number) and `coverage`, the share of the item's words under
    tiles, where that is at least `least`.  Case and white space don't matter.  Null or empty
    texts, rows without an id, and items of fewer than five words match nothing.  Repeated documents give repeated rows,
repeated items don't.  Other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    benchmark = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // BENCHMARK_BYTES + 1
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, tiles int, coverage double")
    for k in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).distinct().toArrow().sort_by("item_id")
        items = []
        for batch in part.to_batches():
            for block in blocks(batch["text"]):
                found = words(block)
                for i, (start, end) in enumerate(zip(found.offsets[:-1], found.offsets[1:], strict=True)):
                    if end - start >= SHINGLE_WORDS:
                        items.append((batch["item_id"][block.first + i].as_py(), found.hashes[start:end]))
        if items:
            out = out.union(docs.mapInArrow(_tiled(items), out.schema))
    return out.where(F.col("coverage") >= least)
