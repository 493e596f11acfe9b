"""Importance resampling against a plain version that hashes every feature on its own."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paystar.llm import resampling
from paystar.llm.words import text_slices
from tests.llm.samples import documents, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text: str | None) -> list[int]:
    own = WORD.findall((text or "").translate(LOWER))
    return [zlib.crc32(f.encode()) for f in own + [" ".join(p) for p in zip(own, own[1:])]]


def plain(docs: list[tuple[int, str | None]], target: list[str | None], percent: int) -> dict[int, tuple]:
    s = Counter(f % 10_000 for _, text in docs for f in features(text))
    t = Counter(f % 10_000 for text in target for f in features(text))
    s_all, t_all, out, able = s.total(), t.total(), {}, []
    for i, text in docs:
        own = [f % 10_000 for f in features(text)]
        gains = [math.floor(1000 * math.log((t[f] + 1) * (s_all + 10_000) / ((s[f] + 1) * (t_all + 10_000)))) for f in own]
        weight = sum(gains) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = (len(own), weight, score, None)
        if len(own) >= 39:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[:percent * len(able) // 100], 1):
        out[i] = (*out[i][:3], rank)
    return out


def test_crcs_of_long_and_odd_features():
    texts = ["A b", "É" * 100 + " " + "x" * 63 + " y" * 3, "q" * 64, "w" * 65 + "," + "v" * 20_000 + " u", None, "", "...", "a", "0Z\x00é"]
    for first, end, raw, at in text_slices(pa.array(texts), lower=False):
        alone, pair, follows, offsets = resampling.feature_crcs(raw, at)
        for i in range(end - first):
            own = slice(offsets[i], offsets[i + 1])
            assert alone[own].tolist() + pair[own][follows[own]].tolist() == features(texts[first + i])


@pytest.mark.parametrize("percent", [25, 100, 0])
def test_ranks_match_plain_version(spark, percent):
    common = words(60, 1)
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(common, rng.integers(1, 60))) for _ in range(300)]
    texts += [None, "", "A a  A", "z" * 70_000, texts[0].upper(), *[" ".join(common)] * 40]
    target = [" ".join(common[:20]), None, texts[5]]
    got = {r["doc_id"]: tuple(r)[1:] for r in resampling.ranked(documents(spark, texts), documents(spark, target), percent).collect()}
    assert got == plain(list(enumerate(texts)), target, percent)


def test_drawn_rows_keep_their_columns_and_lean_to_the_target(spark):
    near, far = words(40, 1), words(40, 2)
    texts = [" ".join(np.random.default_rng(i).choice(near if i % 4 == 0 else far, 50)) for i in range(400)]
    drawn = resampling.resampled(documents(spark, texts), documents(spark, [" ".join(near)]))
    assert drawn.columns == documents(spark, texts).columns
    ids = [r["doc_id"] for r in drawn.collect()]
    assert len(ids) == 100 and sum(i % 4 == 0 for i in ids) > 40


def test_empty_tables_and_null_ids(spark):
    docs = documents(spark, [" ".join(words(30, 1))] * 4, ids=[None, None, 1, 1])
    assert resampling.ranked(docs.limit(0), docs).count() == 0
    assert sorted(r["rank"] for r in resampling.ranked(docs, docs.limit(0), 100).collect()) == [1, 2, 3, 4]
