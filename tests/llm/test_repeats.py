"""Repeated passages against a count of every string."""

from __future__ import annotations

from collections import Counter

import pytest

from paystar.llm import repeats
from tests.llm.samples import documents, words


def expected(texts: list[str | None], length: int) -> list[tuple[int, bytes, int]]:
    """(bytes, what is left, removed runs) of every text."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * (len(d) + 1)
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(a and not b for a, b in zip(gone, gone[1:]))
        out.append((len(d), bytes(b for b, g in zip(d, gone) if not g), runs))
    return out


def corpus() -> list[str | None]:
    plain = [" ".join(words(60, seed)) for seed in range(12)]
    shared = " ".join(words(25, 99))
    edited = plain[0].split()
    edited[30] = "other"
    return [*plain, *(f"{p[:70 + i]}{shared}{p[-90:]}" for i, p in enumerate(plain[:9])), " ".join(edited), plain[3], plain[3],
            None, "", "short", "a" * 300, "ab" * 40 + "c" + "ab" * 40, shared + shared]


@pytest.mark.parametrize("length,bucket,shard", [(60, 2 << 20, 1 << 18), (60, 4000, 700), (61, 300, 100)])
def test_matches_a_count_of_every_string(spark, monkeypatch, length, bucket, shard):
    """Small buckets and shards exercise the merge, and anchors too large for a bucket."""
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket)
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)
    texts = corpus()
    rows = repeats.without_repeats(documents(spark, texts), length).collect()
    got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), len(r["spans"])) for r in rows}
    assert len(rows) == len(texts) and got == dict(enumerate(expected(texts, length)))


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(words(60, 1))
    rows = repeats.without_repeats(documents(spark, [text, text, None], ids=[7, 7, None])).collect()
    assert sorted(len(r["kept"]) for r in rows) == [0, 0, 0]
    assert repeats.without_repeats(documents(spark, [])).collect() == []
