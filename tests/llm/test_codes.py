"""Product codes against a plain version that compares every part with every entry."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from paystar.llm import codes, jobs


def plain(rows: list[tuple], entries: int = 256) -> tuple[dict[int, tuple[str, int]], np.ndarray]:
    kept = sorted((i, v) for i, v, _ in rows if v and None not in v and np.isfinite(v).all())
    cells = np.floor(1024 * np.array([v for _, v in kept])).astype(np.int64).reshape(len(kept), 4, -1)
    books = cells[:entries].copy()

    def nearest(p):
        squares = ((cells[:, p, None] - books[None, :, p]) ** 2).sum(axis=2)
        return squares.argmin(axis=1), squares.min(axis=1)

    for _ in range(4):
        found = [nearest(p)[0] for p in range(4)]
        for p in range(4):
            for e in range(len(books)):
                own = cells[found[p] == e, p]
                if len(own):
                    books[e, p] = own.sum(axis=0) // len(own)
    final = [nearest(p) for p in range(4)]
    return {i: ("".join(f"{final[p][0][k]:02x}" for p in range(4)), int(sum(final[p][1][k] for p in range(4))))
            for k, (i, _) in enumerate(kept)}, books.transpose(1, 0, 2)


@pytest.mark.parametrize("n,width,spread", [(3000, 64, 0.2), (900, 8, 0.004), (40, 16, 5.0), (1, 4, 1.0)])
def test_codes_match_plain_version(spark, tmp_path, n, width, spread):
    rng = np.random.default_rng(n)
    rows = [(int(i), rng.normal(0, spread, width).astype(np.float32).tolist(), int(i % 3) if i % 7 else None) for i in rng.permutation(n)]
    rows += [(n + 1, None, 1), (n + 2, [None] * width, 1), (n + 3, [float("nan")] * width, 1), (n + 4, [float("inf")] * width, 2),
             (n + 5, [], 2), (n + 6, rows[0][1], 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.vector_codes(spark, str(tmp_path)).collect()
    want, books = plain(rows)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == want
    assert {r["codebooks_sha256"] for r in got} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}
    labels = {i: label for i, _, label in rows}
    for r in got:
        assert r["label_error"] == sum(e for i, (_, e) in want.items() if labels[i] == labels[r["vec_id"]])


def test_tree_skips_groups_and_keeps_ties():
    rng = np.random.default_rng(3)
    entries = rng.integers(-3, 3, (256, 4)) + 100 * rng.integers(0, 4, (256, 1))
    queries = rng.integers(-5, 320, (5000, 4))
    squares = ((queries[:, None] - entries) ** 2).sum(axis=2)
    number, square = codes.EntryTree(entries).nearest(queries)
    assert (number == squares.argmin(axis=1)).all() and (square == squares.min(axis=1)).all()


def test_codes_decode_to_something_near(spark, data_root):
    rows = codes.whole_vectors(spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet"))
    books = codes.train(rows)
    back = codes.encoded(rows, books).join(rows.select("vec_id", "cells"), "vec_id").toPandas()
    cells = np.stack(back["cells"]) / codes.SCALE
    lost = np.linalg.norm(books.decode(np.array([list(c) for c in back["code"]])) - cells, axis=1)
    assert lost.mean() < 0.8 * np.linalg.norm(cells - cells.mean(axis=0), axis=1).mean()


def test_empty_table_and_bad_input(spark):
    schema = "vec_id long, embedding array<float>, label int"
    rows = codes.whole_vectors(spark.createDataFrame([], schema))
    assert codes.with_label_errors(codes.encoded(rows, codes.train(rows))).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        codes.train(codes.whole_vectors(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 0)], schema)))
