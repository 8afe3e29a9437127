"""Token ids of whole texts, many texts at a time.

The tokenizers this serves never let a token cross white space.  So each different word is encoded
once in a Python process, and a text's ids are those of its words in a row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wattlake.llm.words import block_hashes, blocks, words

_KNOWN_WORDS = 1 << 20
_ENCODED_AT_ONCE = 1 << 13
"""The tokenizer's results take far more memory than the ids in them."""


class _Encoder:
    """A tokenizer with the ids of the words it has met."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.numbers, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def places(self, numbers: np.ndarray, spell) -> np.ndarray:
        """Where each of the sorted word numbers is held, after encoding the new ones; `spell` gives their text."""
        if len(self.numbers) > _KNOWN_WORDS:
            self.forget()
        at = np.searchsorted(self.numbers, numbers)
        new = np.flatnonzero(np.append(self.numbers, np.uint64(0))[at] != numbers) if len(self.numbers) else np.arange(len(numbers))
        if len(new):
            found, counts = [self.ids], []
            for part in np.split(new, range(_ENCODED_AT_ONCE, len(new), _ENCODED_AT_ONCE)):
                ids = [e.ids for e in self.tokenizer.encode_batch_fast([spell(i) for i in part.tolist()], add_special_tokens=False)]
                counts += map(len, ids)
                found.append(np.fromiter((i for x in ids for i in x), np.uint32))
            count = np.array(counts)
            first = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate(found)
            self.first, self.count = np.insert(self.first, at[new], first), np.insert(self.count, at[new], count)
            self.numbers = np.insert(self.numbers, at[new], numbers[new])
        return np.searchsorted(self.numbers, numbers)


_encoder = lru_cache(maxsize=1)(_Encoder)


class Encoded(NamedTuple):
    """Ids of texts `first` and on: those of text i are ids[offsets[i]:offsets[i + 1]], the last being the end id."""

    first: int
    ids: np.ndarray
    offsets: np.ndarray


def encoded(texts: pa.Array, path: str, end_id: int) -> Iterator[Encoded]:
    """Encode every text with the tokenizer file at `path` and close it with `end_id`; a null text has only that."""
    encoder = _encoder(path)
    for block in blocks(texts):
        found = words(block)
        # Special tokens are spelled in one case only, so words are told apart by their exact bytes.
        exact = block_hashes(block.data, found.starts, found.ends)
        numbers, first, place = np.unique(exact, return_index=True, return_inverse=True)
        data, starts, ends = block.data, found.starts[first], found.ends[first]
        spell = lambda i, data=data, starts=starts, ends=ends: data[starts[i] : ends[i]].tobytes().decode()
        place = encoder.places(numbers, spell)[place] if len(numbers) else place
        count = encoder.count[place]
        after = np.append(0, np.cumsum(count))
        offsets = after[found.offsets] + np.arange(len(found.offsets))
        source = np.repeat(encoder.first[place] - after[:-1], count) + np.arange(after[-1])
        ids = np.full(offsets[-1], end_id, dtype=np.uint32)
        inside = np.ones(len(ids), dtype=bool)
        inside[offsets[1:] - 1] = False
        ids[inside] = encoder.ids[source]
        yield Encoded(block.first, ids, offsets)


def pieces(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents of the given sizes: index of the document, start and length of each piece."""
    cuts = -(-sizes // longest)
    doc = np.repeat(np.arange(len(sizes)), cuts)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * longest
    return doc, start, np.minimum(longest, sizes[doc] - start)
