"""The similarity join against all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from paystar.llm import jaccard
from tests.llm.samples import documents, words


def shingles(text: str | None) -> frozenset:
    w = re.findall(r"\w+", (text or "").lower())
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def corpus() -> list[str | None]:
    draw, out = random.Random(3), []
    for seed in range(25):
        base = words(120, seed)
        out.append(" ".join(base))
        for _ in range(seed % 5):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(120)] = "edited"
            out.append(" ".join(copy))
    return out + [out[0], out[0].upper(), None, "", "...", "one", "one two", "One, two"]


@pytest.mark.parametrize("rows_in_block", [400, 3])
def test_finds_every_link(spark, monkeypatch, rows_in_block):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", rows_in_block)
    texts = corpus()
    sets = [shingles(t) for t in texts]
    group, links = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = jaccard.similar_documents(documents(spark, texts)).collect()
    assert sorted((r["doc_id"], r["group_id"], r["links"]) for r in rows) == list(zip(range(len(texts)), group, links))


def test_one_row_of_each_group_stays(spark):
    texts = corpus()
    docs = documents(spark, [*texts, texts[1], texts[1]], ids=[*range(len(texts)), 0, 0])
    kept = jaccard.one_of_each(docs)
    assert kept.columns == docs.columns
    sets = [s for s in (shingles(r["text"]) for r in kept.collect()) if s]
    assert all(len(a & b) < 0.8 * len(a | b) for a, b in combinations(sets, 2)) and len(sets) >= 25
    assert jaccard.one_of_each(documents(spark, [])).count() == 0


def test_copies_of_other_spelling_keep_their_near_duplicate(spark):
    base = words(120, 1)
    texts = [" ".join([*base[:i], base[i].upper(), *base[i + 1:]]) for i in range(8)] + [" ".join([*base[:-1], "edited"])]
    docs = documents(spark, texts)
    rows = jaccard.similar_documents(docs).collect()
    assert sorted((r["doc_id"], r["group_id"], r["links"]) for r in rows) == [(i, 0, 8) for i in range(9)]
    assert [r["doc_id"] for r in jaccard.one_of_each(docs).collect()] == [0]


def test_a_chain_of_loosely_similar_texts_has_no_links(spark):
    parts = [words(60, seed) for seed in range(60)]
    texts = [" ".join(a + b) for a, b in zip(parts, parts[1:])]
    rows = jaccard.similar_documents(documents(spark, texts)).collect()
    assert all(r["links"] == 0 and r["group_id"] == r["doc_id"] for r in rows)


def test_long_texts_are_compared_whole(spark):
    base = words(200_000, 9)
    texts = [" ".join(base), " ".join(base[:170_000] + words(30_000, 10)), " ".join(base[:100_000] + words(100_000, 11))]
    rows = jaccard.similar_documents(documents(spark, texts)).collect()
    assert sorted((r["group_id"], r["links"]) for r in rows) == [(0, 0), (1, 0), (2, 0)]
    near = [texts[0], " ".join(base[:190_000] + words(10_000, 10))]
    assert [r["links"] for r in jaccard.similar_documents(documents(spark, near)).collect()] == [1, 1]
