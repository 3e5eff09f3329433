"""Token ids of whole texts, computed in Arrow batches.

Tokenizers that split at white space encode a word the same way wherever it
stands.  For those, each batch is reduced to its distinct words, and numpy puts
the ids of every text together.  Distinct words of plain letters are merged in
one call by tiktoken, given the tokenizer's own merge list; all other words go
through the tokenizers library.  Tokenizers of another kind encode each text as
it is.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once, and odd words remembered by one Python worker; both only bound memory.
SLICE_BYTES = 8 << 20
CACHED_WORDS = 200_000
# Text encoded at once; encoding takes many times its size.
_ENCODED_BYTES = 4 << 20

# Latin letters, then other signs: the pre-tokenizer cuts exactly between the two.
_SIGNS = r"[!-&(-/:-@\[-`{-~]"
_SIGN_LIST = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and c != ord("'"))
_PLAIN_WORD = f"^[a-zA-ZÀ-ÖØ-öø-įı-ɏ]+{_SIGNS}*$"


def byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of about ``limit`` bytes; yields (first row, texts)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def word_merger(spec: dict):
    """A tiktoken encoding that merges as the byte-level model in ``spec`` does, and the model's id of each rank.

    The model marks the last letter of a word; here a zero byte follows the
    word and joins that letter before any other merge.
    """
    import tiktoken

    byte_of = {c: b for b, c in byte_alphabet().items()}
    suffix, vocab = spec["end_of_word_suffix"], spec["vocab"]

    def raw(token: str) -> bytes:
        ends = token.endswith(suffix) and token != suffix
        return bytes(byte_of[c] for c in (token[: -len(suffix)] if ends else token)) + b"\0" * ends

    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["merges"]]
    tokens = [*byte_of, *(c + suffix for c in byte_of), *(a + b for a, b in merges)]
    ranks = {raw(t): i for i, t in enumerate(tokens)}
    merger = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    return merger, np.array([vocab[t] for t in tokens], np.uint32), np.array([t.endswith(suffix) for t in tokens])


class TextEncoder:
    """Encodes text columns with the tokenizer stored at ``path``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocab_size = self.tokenizer.get_vocab_size()
        self.known: dict[str, bytes] = {}
        spec = json.loads(self.tokenizer.to_str())
        kinds = [[s["type"] for s in (spec[part] or {}).get(key, [])] for part, key in
                 (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        self.by_word = kinds == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]
        if self.by_word:
            self.merger, self.id_of_rank, self.ends_word = word_merger(spec["model"])

    def _odd_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that hold digits, apostrophes, other scripts and the like."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        for word, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = np.array(e.ids, "<u4").tobytes()
        return [self.known[w] for w in words]

    def _plain_words(self, words: pa.Array, signs: bool) -> tuple[np.ndarray, np.ndarray]:
        """All ids of lower-case plain words in a row, and how many each word has; ``signs``: all end in signs."""
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if signs:
            words = pc.replace_substring_regex(words, f"({_SIGNS}+)$", "\0\\1")
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "\0")[0].as_py()
        ranks = self.merger.encode_to_numpy(text + "\0")
        ends = np.flatnonzero(self.ends_word[ranks])[int(signs)::1 + signs] + 1
        return self.id_of_rank[ranks], np.diff(ends, prepend=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin (one entry more than texts); null counts as empty."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            starts = np.concatenate(([0], np.cumsum([len(i) for i in found], dtype=np.int64)))
            return np.fromiter((i for ids in found for i in ids), np.uint32, starts[-1]), starts
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        plain = pc.match_substring_regex(coded.dictionary, _PLAIN_WORD)
        lower = pc.utf8_lower(coded.dictionary)
        signs = pc.and_(plain, pc.less(pc.binary_length(pc.ascii_rtrim(lower, _SIGN_LIST)), pc.binary_length(lower)))
        plain = pc.and_not(plain, signs)
        odd = pc.invert(pc.or_(plain, signs))
        odd_ids = self._odd_words(coded.dictionary.filter(odd).to_pylist())
        parts = [self._plain_words(lower.filter(plain), False), self._plain_words(lower.filter(signs), True),
                 (np.frombuffer(b"".join(odd_ids), "<u4"), np.fromiter(map(len, odd_ids), np.int64, len(odd_ids)) // 4)]
        ids, size = (np.concatenate(x) for x in zip(*parts))
        order = np.concatenate([np.flatnonzero(m.to_numpy(zero_copy_only=False)) for m in (plain, signs, odd)])
        # A column holds less than 2 GB of text, so its ids can be counted in 32 bits.
        first, count = np.empty(len(order), np.int32), np.empty(len(order), np.int32)
        first[order], count[order] = np.cumsum(size) - size, size
        at = coded.indices.to_numpy()
        count = count[at]
        ends = np.concatenate(([0], np.cumsum(count, dtype=np.int32)), dtype=np.int32)
        pick = np.repeat(first[at] - ends[:-1], count)
        pick += np.arange(ends[-1], dtype=np.int32)
        return ids[pick], ends[words.offsets.to_numpy() - words.offsets[0].as_py()]


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder for ``path``, kept for the life of a Python worker."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each row's ``doc_id`` and ids, ``end_id`` last, from batches holding ``doc_id`` and ``text``."""
    end = np.array([end_id], np.uint32)
    for batch in batches:
        doc_ids = batch.column("doc_id").to_pylist()
        for first, texts in text_slices(batch.column("text"), _ENCODED_BYTES):
            ids, starts = encoder(path).encode(texts)
            for k in range(len(texts)):
                yield doc_ids[first + k], np.concatenate((ids[starts[k]:starts[k + 1]], end))
