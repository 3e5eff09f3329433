"""Exact copies against a plain grouping."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from factorylens.llm.copies import group_copies
from tests.llm.conftest import ODD_TEXTS


def norm(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("digest", [F.md5, lambda c: F.substring(F.md5(c), 1, 1)])
def test_groups_of_equal_texts(spark, odd_docs, digest):
    """The second digest is so short that different texts share it, which the comparison of texts must undo."""
    groups = defaultdict(list)
    for i, t, _ in ODD_TEXTS:
        groups[norm(t)].append(i)
    want = []
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (i is None, i or 0))
        for k, i in enumerate(sorted(ids, key=lambda i: (i is None, i or 0))):
            want.append((i, keep, len(ids), k == 0, hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in group_copies(odd_docs, digest).collect())
    assert group_copies(odd_docs.limit(0), digest).count() == 0
