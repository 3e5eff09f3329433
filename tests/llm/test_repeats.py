"""Removed passages against a scan of every string."""

import hashlib
import random

import numpy as np
import pytest

from factorylens.llm import repeats
from factorylens.llm.repeats import remove_repeats
from tests.llm.conftest import ODD_TEXTS


def brute(rows, length):
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    seen, out, before = set(), [], {}
    for doc_id, text, tag in sorted(rows, key=key):
        raw = (text or "").encode()
        if (doc_id, text or "") in before:  # the same document again
            out.append(before[doc_id, text or ""])
            continue
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(raw[i:i + length])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        before[doc_id, text or ""] = (str(doc_id), len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
        out.append(before[doc_id, text or ""])
    return sorted(out)


@pytest.mark.parametrize("members", [4096, 5])
def test_every_repeated_string_goes(spark, monkeypatch, members):
    monkeypatch.setattr(repeats, "_MEMBERS", members)
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghé", k=rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(10, 60))) for _ in range(6)]
    rows = [(i, t) for i, t, _ in ODD_TEXTS]
    for i in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randint(1, 40))) for _ in range(rng.randint(1, 5))]
        text = " ".join(parts)
        if rng.random() < 0.5:  # an edit that cuts a passage
            at = rng.randrange(len(text))
            text = text[:at] + word() + text[at + 2:]
        rows.append((i + 20, text))
    rows += [(200, "the " * 80), (201, "x" * 99), (202, "x" * 100), (203, "x" * 101), (204, rows[20][1])]
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, pos int")
    tags = {r.text: r.tag for r in df.selectExpr("text", "hash(coalesce(text, '')) AS tag").collect()}
    got = remove_repeats(df.repartition(5), 100).drop("kept").collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == brute([(i, t, tags[t]) for i, t in rows], 100)


@pytest.mark.parametrize("members", [4096, 20])
def test_very_common_passage(spark, monkeypatch, members):
    """A passage that stands in most texts, each time among other words."""
    monkeypatch.setattr(repeats, "_MEMBERS", members)
    rng = random.Random(3)
    words = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = words(230)
    rows = []
    for i in range(150):
        start = rng.choice([0, 0, 0, rng.randint(1, 140)])
        rows.append((i, words(rng.randint(0, 90)) + passage[start:rng.choice([230, 230, rng.randint(start, 230)])] + words(rng.randint(0, 90))))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    tags = {r.text: r.tag for r in df.selectExpr("text", "hash(text) AS tag").collect()}
    got = remove_repeats(df.repartition(9), 100).drop("kept").collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == brute([(i, t, tags[t]) for i, t in rows], 100)


def test_numbers_of_equal_runs():
    rng = np.random.default_rng(4)
    raw = np.repeat(rng.integers(97, 99, (8, 168), dtype=np.uint8), 6, axis=0)
    raw[np.arange(48), rng.integers(0, 168, 48)] = 120  # one edit in each row
    for length in (100, 93, 64):
        code = repeats.equal_runs(raw, length)
        known = {}
        for row, numbers in enumerate(code):
            for at, number in enumerate(numbers):
                run = (at, raw[row, at:at + length].tobytes())
                assert known.setdefault(run, number) == number
        assert len(set(known.values())) == len(known)


def test_no_documents(spark, odd_docs):
    assert remove_repeats(odd_docs.limit(0)).count() == 0
