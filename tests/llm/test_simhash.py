"""Fingerprints and their groups against all pairs."""

import random
import re

import xxhash

from factorylens.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(codes, radius=3):
    """Smallest number reachable from each code, by comparing all pairs."""
    group = list(range(len(codes)))
    for b in range(len(codes)):
        for a in range(b):
            if (codes[a] ^ codes[b]).bit_count() <= radius and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_all_pairs(spark, odd_docs):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    base = [[rng.choice(words) for _ in range(120)] for _ in range(40)]
    texts = [" ".join(rng.choice(words) if rng.random() < 0.01 else w for w in rng.choice(base)) for _ in range(250)]
    texts += [None, " \n", "one", "One", "one two", "one two three", "Straße ÉCOLE école"] + texts[:3]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, code string")
    codes = [plain_fingerprint(t) for t in texts]
    want = {i: (f"{c:016x}", g) for i, (c, g) in enumerate(zip(codes, components(codes)))}
    got = {r["doc_id"]: tuple(r)[1:] for r in simhash.fingerprint_groups(docs).collect()}
    assert got == want and len({g for _, g in want.values()}) < len(set(codes))
    assert simhash.fingerprint_groups(odd_docs).count() == odd_docs.count()
    assert simhash.fingerprint_groups(odd_docs.limit(0)).count() == 0


def test_shards_split_until_trees_fit(spark):
    """A dense family of fingerprints, of which no tree may hold more than 20."""
    rng = random.Random(3)
    codes = {sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(300)}
    codes = sorted(codes | {rng.getrandbits(64) for _ in range(200)})
    rows = spark.createDataFrame([(c - (1 << 64) if c >> 63 else c,) for c in codes], "code long")
    index = {c: k for k, c in enumerate(codes)}
    group = list(range(len(codes)))
    for r in simhash.links(rows, 3, 20).collect():
        a, b = (group[index[x % (1 << 64)]] for x in r)
        assert (r["a"] % (1 << 64) ^ r["b"] % (1 << 64)).bit_count() <= 3
        group = [min(a, b) if g in (a, b) else g for g in group]
    assert group == components(codes)


def test_long_texts_are_read_in_parts(monkeypatch):
    text = b"One two three  four five\nsix seven eight nine ten eleven"
    want = simhash.fingerprint(text)
    for part in (1, 5, 9, 30):
        monkeypatch.setattr(simhash, "_PART", part)
        assert simhash.fingerprint(text) == want
        assert simhash.fingerprint(b" a  b ") == simhash.fingerprint(b"a b")
