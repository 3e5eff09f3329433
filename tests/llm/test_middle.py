"""Fill-in-the-middle texts against a plain rebuilding with strings."""

import hashlib
import re

from factorylens.llm import middle

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")
# Made-up texts: sentinels, parts of sentinels, letters of other scripts, and one longer than a part.
TEXTS = ["<P>", "a <S> b", "<P", "<<>>P> S>", "", None, "abc", "é1é", "漢字 and words\r\n", "x" * 50, "Wort für Wort, 1 < 2 > 0"] * 30
TEXTS.append("long words & more " * 90_000)


def plainly(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    sha = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(sha[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    before, inside, after = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{after}<P>{before}<M>{inside}" if form == "spm" else f"<P>{before}<S>{after}<M>{inside}"
    return doc_id, len(units), form, len(before), len(inside), output


def test_texts_equal_a_plain_rebuilding(spark):
    rows = [(i if i % 50 else None, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, output string")
    got = middle.restore(middle.fill_in_middle(docs)).collect()
    want = [plainly(*r) for r in rows]
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:6]) for r in got)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert all(hashlib.sha256(r["output"].encode()).hexdigest() == r["output_sha256"] for r in got)
    assert sorted(t or "" for t in TEXTS) == sorted(r["restored"] for r in got)


def test_odd_rows(spark, odd_docs):
    got = middle.restore(middle.fill_in_middle(odd_docs))
    assert sorted(r["restored"] for r in got.collect()) == sorted(r["text"] or "" for r in odd_docs.collect())
    assert middle.fill_in_middle(odd_docs.limit(0)).count() == 0


def test_long_texts_are_cut_in_parts(monkeypatch):
    text = "añb 漢c1dd ee, f".encode()
    whole = middle.Units(text)
    places = [whole.place(k) for k in range(whole.n + 1)]
    lengths = [whole.characters(0, p) for p in places]
    for part in range(1, len(text)):
        monkeypatch.setattr(middle, "_PART", part)
        units = middle.Units(text)
        assert [units.place(k) for k in range(units.n + 1)] == places
        assert [units.characters(0, p) for p in places] == lengths


def test_units_of_many_texts_are_found_at_once(monkeypatch):
    texts = [t.encode() for t in ("ab", "cd e", "", "", "é1é", "漢字x", "yz")]
    firsts = [sum(map(len, texts[:i])) for i in range(len(texts))]
    alone = [middle.Units(t) for t in texts]
    places = [first + u.place(k) for first, u in zip(firsts, alone) for k in range(u.n)]
    for part in (1, 2, 3, 1 << 20):
        monkeypatch.setattr(middle, "_PART", part)
        units = middle.Units(b"".join(texts), firsts)
        assert units.before.tolist() == [sum(u.n for u in alone[:i]) for i in range(len(texts))]
        assert units.place(range(units.n)).tolist() == places
        assert units.characters(firsts, [*firsts[1:], len(units.text)]).tolist() == [len(t.decode()) for t in texts]
