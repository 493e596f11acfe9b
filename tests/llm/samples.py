"""Made-up documents for the tests: random words, with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, shard int"


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnoprstuvéö", k=draw.randint(2, 8))) for _ in range(n)]


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None,
              ids: list[int | None] | None = None) -> DataFrame:
    """Rows with the columns of a corpus, and two more whose names results also use."""
    ids = ids or list(range(len(texts)))
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    return spark.createDataFrame([(i, t, None, s, len(t or ""), 0.5, 99) for i, t, s in zip(ids, texts, sources)], SCHEMA)
