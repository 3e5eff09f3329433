"""Sets of five-word shingles, as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from factorylens.llm.tokens import text_slices

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of each text, letters A-Z in lower case, and where each text's words begin."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    filled = pc.greater(pc.binary_length(coded.dictionary), 0).to_numpy(zero_copy_only=False)
    at = coded.indices.to_numpy()
    keep = filled[at] if len(at) else np.zeros(0, bool)
    starts = np.concatenate(([0], np.cumsum(keep)))[words.offsets.to_numpy() - words.offsets[0].as_py()]
    return hashes[at[keep]], starts


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` words in a row, whatever text they belong to."""
    run = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        run = run * _FACTOR + words[k:k + len(run)]
    return mixed(run)


def shingle_runs(texts: pa.Array, length: int = 5) -> Iterator[np.ndarray]:
    """All shingles of a text column in reading order, with some across the border of two texts."""
    for _, part in text_slices(texts):
        yield _runs(word_hashes(part)[0], length)


def shingle_sets(texts: pa.Array, length: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in ascending order.

    A text with fewer words has one shingle, all of them; one without words has none.
    """
    for _, part in text_slices(texts):
        words, starts = word_hashes(part)
        run = _runs(words, length)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if b - a >= length:
                yield np.unique(run[a:b - length + 1])
            else:
                whole = np.full(int(b > a), b - a, np.uint64)
                for w in words[a:b]:
                    whole = (whole * _FACTOR) ^ w
                yield mixed(whole)
