"""Streams: the final result matches the batch definition however rows are batched or restarted."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from paystar.operators.load import load_star
from paystar.schema import STAGING, read_staging, read_star
from paystar.streaming import common
from paystar.streaming import jobs as streams
from paystar.streaming.common import run_until_done


@pytest.fixture(scope="module")
def small(spark, data_root):
    return read_star(spark, f"{data_root}/sf0.001"), read_staging(spark, f"{data_root}/sf0.001")


def _land(staging, folder: str, files: list[str]) -> str:
    """Land the rows of the named source files, one folder each; return a glob of the landed files."""
    for name in files:
        (staging.where(F.col("source_file") == name).coalesce(1)
         .write.mode("errorifexists").parquet(f"{folder}/{name}.parquet"))
    return f"{folder}/*/*.parquet"


def _sources(staging) -> list[str]:
    return [r[0] for r in staging.select("source_file").distinct().orderBy("source_file").collect()]


def test_segments_hold_every_batch_once():
    for batches in (0, 1, 15, 16, 17, 255, 256, 4_097, 70_000):
        found = common.segments(batches)
        assert [first for first, _ in found] == [sum(n for _, n in found[:i]) for i in range(len(found))]
        assert sum(n for _, n in found) == batches and len(found) <= 15 * 5


def test_rerunning_a_finished_stream_changes_nothing(spark, small, tmp_path):
    star, staging = small
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    landing = _land(staging, str(tmp_path / "landing"), _sources(staging))
    run_until_done(streams.stream_daily_arrivals(spark, landing, out, ck, max_files_per_trigger=2))
    first = sorted(map(tuple, streams.stream_daily_arrivals_result(spark, out).collect()))
    run_until_done(streams.stream_daily_arrivals(spark, landing, out, ck, max_files_per_trigger=2))
    assert sorted(map(tuple, streams.stream_daily_arrivals_result(spark, out).collect())) == first
    assert sum(r[2] for r in first) == staging.count()


def test_replayed_micro_batch_is_idempotent(spark, small, tmp_path, monkeypatch):
    """Deleting the last commit makes the stream run that batch again on restart."""
    monkeypatch.setattr(common, "SEGMENT", 2)
    star, staging = small
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    landing = _land(staging, str(tmp_path / "landing"), _sources(staging))
    run_until_done(streams.stream_load_star(spark, landing, star, out, ck, max_files_per_trigger=1))
    before = sorted(map(tuple, streams.stream_load_star_result(spark, star, out).collect()))
    commits = sorted((tmp_path / "ck" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    crc = commits[-1].with_name(f".{commits[-1].name}.crc")
    commits[-1].unlink()
    if crc.exists():
        crc.unlink()
    run_until_done(streams.stream_load_star(spark, landing, star, out, ck, max_files_per_trigger=1))
    after = sorted(map(tuple, streams.stream_load_star_result(spark, star, out).collect()))
    assert after == before
    batch, _ = load_star(spark, staging, star, str(tmp_path / "batch"))
    assert after == sorted((r["table_name"], r["rows_after"]) for r in batch.collect())
    ids = spark.read.parquet(f"{out}/payments").select("payment_id")
    assert ids.distinct().count() == ids.count()
    assert ids.agg(F.min("payment_id")).first()[0] > star.payments.agg(F.max("payment_id")).first()[0]


def test_only_the_first_batch_of_the_load_stream_reads_the_stars_payments(spark, small, tmp_path):
    star, staging = small
    out, ck, names = str(tmp_path / "out"), str(tmp_path / "ck"), _sources(staging)
    landing = _land(staging, str(tmp_path / "landing"), names[:1])
    run_until_done(streams.stream_load_star(spark, landing, star, out, ck))
    _land(staging, str(tmp_path / "landing"), names[1:])
    unread = star.replace(payments=star.payments.where(F.raise_error(F.lit("read again")).cast("boolean")))
    run_until_done(streams.stream_load_star(spark, landing, unread, out, ck))
    found = dict(map(tuple, streams.stream_load_star_result(spark, unread, out).collect()))
    kept = staging.where("beneficiary_id IS NOT NULL AND beneficiary_id <> ''").count()
    assert found["payments"] == star.payments.count() + kept
    # Notes may hold the largest id alone; then the payments are counted.
    spark.createDataFrame([(10**6,)], "max_id bigint").write.mode("overwrite").parquet(f"{out}/payment_id_marks/batch_id=1")
    assert dict(map(tuple, streams.stream_load_star_result(spark, star, out).collect())) == found


def test_stream_monitors_match_batch_totals(spark, small, tmp_path):
    star, staging = small
    landing = _land(staging, str(tmp_path / "landing"), _sources(staging))
    run_until_done(streams.stream_monthly_totals(spark, landing, str(tmp_path / "m"), str(tmp_path / "mck"), 1))
    totals = streams.stream_monthly_totals_result(spark, str(tmp_path / "m"))
    kept = staging.where("beneficiary_id IS NOT NULL AND beneficiary_id <> ''")
    assert totals.agg(F.sum("payments")).first()[0] == kept.count()
    want = kept.agg(F.sum(F.replace("amount", F.lit(","), F.lit(".")).cast("decimal(10,2)"))).first()[0]
    assert totals.agg(F.sum("total_amount")).first()[0] == want


def test_bad_row_stops_the_load_stream_before_writing(spark, small, tmp_path):
    star, staging = small
    row = list(staging.where("beneficiary_id <> ''").first())
    row[STAGING.fieldNames().index("amount")] = "1.234,56"
    row[STAGING.fieldNames().index("source_file")] = "bad.csv"
    landing = str(tmp_path / "landing")
    spark.createDataFrame([tuple(row)], STAGING).write.parquet(f"{landing}/bad.parquet")
    with pytest.raises(Exception):
        run_until_done(streams.stream_load_star(spark, f"{landing}/*/*.parquet", star, str(tmp_path / "out"),
                                                str(tmp_path / "ck")))
    assert not (tmp_path / "out" / "payments").exists()


def test_new_beneficiaries_stream_first_sighting(spark, small, tmp_path):
    star, _ = small
    # Made-up raw rows: one new person seen in two files, the later-arriving file first by name.
    rows = [
        ("b.csv", 1, dt.datetime(2025, 2, 1, 8), "2025-01-01", "2025-01-01", "SP", "0100", "X", None, "0000000000777", "NEW", "600,00"),
        ("a.csv", 5, dt.datetime(2025, 2, 3, 8), "2025-01-01", "2024-12-01", "SP", "200", "Y", None, "777", "NEW ", "600,00"),
        ("a.csv", 6, dt.datetime(2025, 2, 3, 8), "2025-01-01", "2024-12-01", "SP", "200", "Y", None, "", "SKIP", "1"),
    ]
    landing = str(tmp_path / "landing")
    spark.createDataFrame(rows, STAGING).write.parquet(f"{landing}/rows.parquet")
    run_until_done(streams.stream_new_beneficiaries(spark, f"{landing}/*/*.parquet", star.beneficiaries, str(tmp_path / "o"),
                                                    str(tmp_path / "ck")))
    got = [tuple(r) for r in streams.stream_new_beneficiaries_result(spark, str(tmp_path / "o")).collect()]
    assert got == [(777, dt.datetime(2025, 2, 1, 8), "b.csv", 100, 2)]


def test_streams_without_a_batch_give_empty_results(spark, tmp_path):
    for result, columns in ((streams.stream_daily_arrivals_result, 5), (streams.stream_monthly_totals_result, 4),
                            (streams.stream_new_beneficiaries_result, 5), (streams.stream_payment_outliers_result, 6)):
        rows = result(spark, str(tmp_path / "nothing"))
        assert rows.count() == 0 and len(rows.columns) == columns
