"""Exact duplicates against a plain grouping, through an index with tiny buckets."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from paystar.llm import exact
from tests.llm.samples import documents, words


def test_matches_a_plain_grouping(spark):
    base = [" ".join(words(5, s)) for s in range(40)]
    texts = base + [b.replace(" ", "\n ") for b in base[:20]] + base[:5] * 6 + [None, "", " \t", "\xa0", "a b", "ab", "ABC", "abc"]
    ids = [*range(len(texts) - 1), None]
    docs = documents(spark, texts, ids=ids)
    groups = defaultdict(list)
    for i, t in zip(ids, texts):
        groups["".join(c for c in t or "" if c not in " \t\n\x0b\x0c\r")].append((-len(t or ""), i is None, i))
    want = set()
    for text, rows in groups.items():
        keep = min(rows)[2]
        digest = hashlib.sha256(text.encode()).hexdigest()
        want |= {(i, keep, len(rows), i == keep, digest) for _, _, i in rows}
    for capacity in (exact.BUCKET_ENTRIES, 3):
        rows = exact.equal_texts(docs, capacity).collect()
        assert {(r[0], r[1], r[2], r[3], bytes(r[4]).hex()) for r in rows} == want and len(rows) == len(texts)


def test_one_of_equal_rows_stays(spark):
    rows = exact.equal_texts(documents(spark, ["x y", "x y", "xy"], ids=[4, 4, 1])).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["kept"]) for r in rows) == [(1, 4, False), (4, 4, False), (4, 4, True)]
    assert exact.equal_texts(documents(spark, [])).collect() == []


def test_directory_splits_full_buckets_only():
    slots = exact.directory({0: 9, 1: 1, 8: 2}, capacity=9, most_bits=4)
    assert len(slots) == 16 and slots[0] != slots[1] and len(set(slots[8:])) == 1
    assert exact.directory({}, 5, 3) == [0]
