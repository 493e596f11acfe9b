"""Benchmark passages planted in documents, whole, re-ordered and incomplete."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from paystar.llm import tiling
from paystar.llm.words import mix
from tests.llm.samples import documents, words


def test_finds_planted_items_only(spark):
    items = [" ".join(words(40, 100 + s)) for s in range(6)] + ["three little words", "", None]
    halves = items[1].split()
    texts = [" ".join(words(300, s)) for s in range(8)]
    texts[0] += " " + items[0].upper() + "!"
    texts[1] = " ".join([*halves[20:], texts[1], *halves[:20]])          # both halves, in the other order
    texts[2] += " " + " ".join(items[2].split()[:25])                    # 25 of 40 words are too few
    texts[3] = f"{items[3]} {texts[3]} {items[4]}"
    texts += [None, "", "three little", "now three little words", items[0], items[0]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    docs = documents(spark, texts)
    rows = tiling.find_leaks(docs, bench).collect()
    want = [(0, 0), (1, 1), (3, 3), (3, 4), (11, 6), (12, 0), (13, 0)]
    assert sorted((r["doc_id"], r["item_id"]) for r in rows) == want
    assert {r["doc_id"]: r["tiles"] for r in rows}[1] == 2
    clean = tiling.without_leaks(docs, bench)
    assert clean.columns == docs.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == [2, 4, 5, 6, 7, 8, 9, 10]
    assert tiling.find_leaks(docs, bench.limit(0)).count() == 0 and tiling.without_leaks(docs.limit(0), bench).count() == 0


def plain_tiles(document: list, item: list, words: int) -> list[tuple[int, int, int]]:
    """Greedy tiling by trying every pair of places."""
    document, item, found = list(document), list(item), []
    while True:
        best = (words - 1, 0, 0)
        for i in range(len(item)):
            for d in range(len(document)):
                n = 0
                while i + n < len(item) and d + n < len(document) and item[i + n] == document[d + n] is not None:
                    n += 1
                if n > best[0]:
                    best = (n, d, i)
        n, d, i = best
        if n < words:
            return found
        found.append((d, i, n))
        document[d:d + n] = [None] * n
        item[i:i + n] = [None] * n


@pytest.mark.parametrize("seed", range(30))
def test_tiles_match_the_plain_version(seed):
    draw = random.Random(seed)
    letters = "ab" if seed % 3 == 0 else "abcdefgh"
    document, item = (draw.choices(letters, k=draw.randint(1, 60)) for _ in range(2))
    if seed % 2:
        document[5:5] = item[len(item) // 2:] + ["z"] + item[:len(item) // 2]
    hashed = [mix(np.array([ord(c) for c in text], np.uint64)) for text in (document, item)]
    for words_in_tile in (2, 5):
        assert tiling.tiles(*hashed, words_in_tile) == plain_tiles(document, item, words_in_tile)


def test_repeated_words_need_no_more_memory_than_others(spark):
    tracemalloc.start()
    same = np.full(80_000, 7, np.uint64)
    assert tiling.tiles(same, same[:300], 5) == [(0, 0, 300)]
    assert tracemalloc.get_traced_memory()[1] < 20 << 20
    tracemalloc.stop()
    docs = documents(spark, ["a b " * 100_000, "a " * 80_000, "b"])
    bench = spark.createDataFrame([(1, "a " * 300), (2, "b a " * 50)], "item_id int, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in tiling.find_leaks(docs, bench).collect()) == [(0, 2), (1, 1)]
