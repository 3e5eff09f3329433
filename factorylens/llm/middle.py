"""Fill-in-the-middle texts through piece tables.

A document is never copied while it is rearranged.  Its text is an immutable
buffer, the sentinels are another, and a list of descriptors (buffer, start, end)
says what the new text consists of.  Two cuts split the text's one descriptor into
prefix, middle and suffix; an arrangement puts them in another order, each behind
its sentinel; the inverse order gives the document back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from factorylens.llm.tokens import text_slices

# Sentinels of prefix, middle and suffix, and the order in which each form writes the three.
SENTINELS = (b"<P>", b"<M>", b"<S>")
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}

_SIGNS = memoryview(b"".join(SENTINELS))
_PART = 1 << 20  # bytes whose units are told apart at once; bounds memory for long texts

Piece = tuple[memoryview, int, int]

_SIGN_PIECES: list[Piece] = [(_SIGNS, end - len(s), end) for s, end in zip(SENTINELS, accumulate(map(len, SENTINELS)))]


def _unit_starts(text: np.ndarray, a: int, b: int) -> np.ndarray:
    """Whether a unit, a run of letters A-Z or any other character, starts at each byte from ``a`` to ``b``."""
    letter = ((text[max(a - 1, 0):b] | 32) - np.uint8(97)) < 26
    starts = (text[a:b] & 0xC0) != 0x80
    if a:
        return starts & ~(letter[1:] & letter[:-1])
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


class Units:
    """Where units lie in texts that stand one behind the other; each text starts one.

    ``firsts`` are the bytes at which the texts start, in order.
    """

    def __init__(self, text: bytes, firsts: Sequence[int] = (0,)):
        self.text, self.firsts = np.frombuffer(text, np.uint8), np.asarray(firsts, np.int64)
        self.before = np.zeros(len(self.firsts), np.int64)  # units before each text
        self.n = 0
        for starts in self._starts():
            self.before += np.searchsorted(starts, self.firsts)
            self.n += len(starts)

    def _starts(self) -> Iterator[np.ndarray]:
        """The bytes at which units start, part by part."""
        for a in range(0, len(self.text), _PART):
            starts = _unit_starts(self.text, a, min(a + _PART, len(self.text)))
            low, high = np.searchsorted(self.firsts, (a, a + len(starts)))
            starts[self.firsts[low:high] - a] = True
            yield a + np.flatnonzero(starts)

    def place(self, units: np.ndarray | int) -> np.ndarray:
        """The bytes at which units start, given their numbers; the end of all texts for the number behind the last."""
        units = np.asarray(units)
        places, passed = np.full(units.shape, len(self.text)), 0
        for starts in self._starts():
            here = (units >= passed) & (units < passed + len(starts))
            places[here] = starts[units[here] - passed]
            passed += len(starts)
        return places

    def characters(self, a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray:
        """Code points between two bytes, or between those of each pair."""
        n = np.zeros(np.broadcast_shapes(np.shape(a), np.shape(b)), np.int64)
        for i in range(0, len(self.text), _PART):
            first = i + np.flatnonzero((self.text[i:i + _PART] & 0xC0) != 0x80)
            n += np.searchsorted(first, b) - np.searchsorted(first, a)
        return n


def arranged(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    return [p for i in FORMS[form] for p in (_SIGN_PIECES[i], parts[i])]


def taken_apart(output: bytes, form: str) -> list[Piece]:
    """The pieces of an arranged text in the document's own order."""
    buffer, order = memoryview(output), FORMS[form]
    at = [output.index(SENTINELS[i]) for i in order]
    ends = [*at[1:], len(output)]
    pieces = {i: (buffer, a + len(SENTINELS[i]), b) for i, a, b in zip(order, at, ends)}
    return [pieces[i] for i in range(len(SENTINELS))]


def stream(pieces: list[Piece]) -> Iterator[memoryview]:
    """The bytes that a piece list stands for, one view after the other."""
    for buffer, a, b in pieces:
        yield buffer[a:b]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange documents for fill-in-the-middle training.

    A text is cut between two of its units (runs of the letters A-Z, and single
    other characters).  The cuts and the form follow from a hash of ``seed`` and
    ``doc_id`` alone, so reruns agree.  Returns one row per row of ``docs``:
    ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars``, the new
    text ``output`` and its ``output_sha256``.  Form ``psm`` writes prefix, suffix
    and middle, ``spm`` suffix, prefix and middle.  Form ``plain`` leaves a text as it
    is: empty and null texts, texts that hold a sentinel, and ``plain_percent`` of the
    others; its lengths are null.  A null id hashes like an empty one, rows with
    equal ids and texts get equal results, other columns are ignored, and an empty
    table gives no rows.
    """
    schema = T.StructType([docs.schema["doc_id"]]).simpleString()[7:-1].replace(":", " ")
    schema += ", n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"

    def rearranged(ids: list, texts: list[bytes]) -> list[pa.Array]:
        whole = b"".join(texts)
        buffer, bounds = memoryview(whole), np.cumsum([0, *map(len, texts)])
        units = Units(whole, bounds[:-1])
        n = np.diff(units.before, append=units.n)
        drawn = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest() for i in ids)
        h = np.frombuffer(drawn, ">u4").reshape(len(ids), -1).astype(np.int64)
        plain = (h[:, 2] % 100 >= 100 - plain_percent) | np.array([not t or any(s in t for s in SENTINELS) for t in texts])
        cuts = units.place(units.before + np.sort(h[:, :2] % (n + 1)[:, None], axis=1).T)
        forms = np.where(plain, "plain", np.where(h[:, 3] % 100 < suffix_first_percent, "spm", "psm")).tolist()
        output = [
            text if form == "plain" else b"".join(stream(arranged([(buffer, start, a), (buffer, a, b), (buffer, b, end)], form)))
            for text, form, start, a, b, end in zip(texts, forms, *(x.tolist() for x in (bounds[:-1], *cuts, bounds[1:])))]
        lengths = units.characters(np.stack((bounds[:-1], cuts[0])), cuts)
        return [pa.array(n), pa.array(forms), *(pa.array(x, mask=plain) for x in lengths), pa.array(output, pa.binary()).cast(pa.string()),
                pa.array([hashlib.sha256(o).hexdigest() for o in output])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                ids = batch.column("doc_id").slice(first, len(texts))
                columns = rearranged(ids.to_pylist(), pc.fill_null(texts, "").cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [ids, *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(run, schema)


def restore(texts: DataFrame) -> DataFrame:
    """Rebuild documents from ``output`` and ``form``, as ``fill_in_middle`` gives them: adds the column ``restored``.

    Nothing else is read, so arranged texts can be stored without the originals.
    Null outputs give null.
    """
    def one(output: bytes | None, form: str) -> bytes | None:
        return output if output is None or form not in FORMS else b"".join(stream(taken_apart(output, form)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, output in text_slices(batch.column("output")):
                part = batch.slice(first, len(output))
                back = map(one, output.cast(pa.binary()).to_pylist(), part.column("form").to_pylist())
                columns = [*part.columns, pa.array(list(back), pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "restored"])

    return texts.mapInArrow(run, T.StructType([*texts.schema.fields, T.StructField("restored", T.StringType())]))
