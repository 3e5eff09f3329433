"""Secret spans against Python's regular expressions.  All credentials here are made up for the test."""

import re

from factorylens.llm.secrets import scan

RULES = [("assign", r"""(?ia:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
         ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
TEXTS = [
    (1, "😀 password = 'abc123' token:x secret=token: abcdefgh PASSWORD=zz9999", "a"), (2, None, "a"), (3, "", None),
    (4, "AKIA" + "Q7" * 8 + " AKIAshort AKIAAKIA" + "B" * 16, "b"), (5, "é " + "0af9" * 6 + "g" + "ab" * 11 + "; api_key: " + "deadbeef" * 4, "b"),
    (6, "key Zx9" + "aB3" * 8 + " here", "a"), (7, "shared Yy1" + "cD4" * 8, "a"), (8, "shared Yy1" + "cD4" * 8, "b"),
    (8, "shared Yy1" + "cD4" * 8, "c"), (9, "token=" * 50 + "secret1", "c"), (10, "word " * 5000 + "passwd:hunter22", None),
]


def base(text):
    found = []
    for rank, (kind, rule, group, least) in enumerate(RULES):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(rule, text or "") if len(m[group]) >= least]
    return [f"{k}:{s}:{e}" for s, _, e, k in sorted(found)]


def test_spans(spark):
    df = spark.createDataFrame([(i, t, s, "x", 1) for i, t, s in TEXTS], "doc_id long, text string, source string, base string, row int")
    rows = scan(df).collect()
    assert sorted((r.doc_id, r.base_spans) for r in rows) == sorted((i, ",".join(base(t))) for i, t, _ in TEXTS)
    by_id = {r.doc_id: r for r in rows}
    assert all(set(filter(None, r.base_spans.split(","))) <= set(r.spans.split(",")) for r in rows)
    assert "owned:4:31" in by_id[6].spans and by_id[6].n_owned == 1  # one owner holds it
    assert by_id[7].spans == "" and by_id[7].n_shared == 1  # three owners copied it
    assert (by_id[1].n_assign, by_id[4].n_access, by_id[5].n_hex) == (2, 2, 2)
    assert scan(df.limit(0)).count() == 0
    plan = scan(df)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_few_and_many_holders(spark):
    two, hot, own = "Qw1" + "eR5" * 8, "Zx2" + "cV6" * 8, "Pl3" + "oK7" * 8
    rows = [(1, f"key {two}", "a"), (2, f"key {two}", "b"), (3, f"mine {own}", "a"), (4, f"mine {own}", "a"), (5, f"mine {own}", "a"),
            *((i, f"example {hot} number {i}", "a") for i in range(10, 40))]
    found = {r.doc_id: (r.spans, r.n_owned, r.n_shared) for r in scan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[1] == found[2] == ("owned:4:31", 1, 0)  # a copy in a second source
    assert found[3] == found[4] == found[5] == ("owned:5:32", 1, 0)  # copies of one text
    assert all(found[i] == ("", 0, 1) for i in range(10, 40))  # pasted into many texts of one source


def test_many_matches_in_one_text(spark):
    """Made-up assignments, so many that work per match must not grow with their number."""
    text = "".join(f"token=made{k:05d}up é\n" for k in range(40_000))
    row = scan(spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")).first()
    assert row.n_assign == 40_000 and row.base_spans == ",".join(base(text))
