"""The tree of conversation beginnings against a plain dictionary of prefixes."""

import hashlib
import random

import pytest

from factorylens.llm.queries import conversation_tree


def plain_tree(conversations):
    members = {}
    for conv_id, turns in conversations:
        turns = tuple((t["role"] or "", t["text"] or "") for t in turns or [])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((conv_id, len(turns)))
    rows = []
    for node, ids in members.items():
        subtree = [x for x in members if x[:len(node)] == node]
        inner = {x[:-1] for x in members if x}
        ends = ",".join(str(i) for i in sorted(i for i, n in ids if n == len(node)))
        rows.append((min(ids)[0], len(node), min(members[node[:-1]])[0] if node else None, len(ids),
                     sum(len(x) == len(node) + 1 for x in subtree), sum(x not in inner for x in subtree),
                     sum((len(members[x]) - 1) * len(x[-1][1]) for x in subtree if x), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("cells", [30, 100, 1 << 18])
def test_tree_equals_plain_prefixes(spark, cells):
    """Small blocks make most nodes go on in others, over several passes."""
    rng = random.Random(cells)
    # Made-up turns; few different ones, so that beginnings are shared.
    made = [[{"role": rng.choice(["user", None]), "text": rng.choice(["a", "bb", "漢字", "", None])} for _ in range(rng.choice([0, 1, 2, 3, 4, 9]))]
            for _ in range(70)]
    made += [None, [], made[3], made[3], made[9] * 4]
    rows = [(k * 7 % 101, turns) for k, turns in enumerate(made)]
    given = spark.createDataFrame([(i, t, "x") for i, t in [*rows, (None, made[0])]],
                                  "conv_id long, turns array<struct<role: string, text: string>>, path string")
    got = [tuple(r) for r in conversation_tree(given, cells).collect()]
    assert sorted(map(str, got)) == sorted(map(str, plain_tree(rows)))
    assert conversation_tree(given.limit(0), cells).count() == 0
