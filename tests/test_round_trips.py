"""Batches loaded on top of each other, text files both ways, and requests judged as a whole."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paystar.operators import load
from paystar.plans.reports import city_vs_state_trend
from paystar.schema import PAYMENTS, STAGING, Star, read_star
from paystar.sources.flatfiles import read_payment_files, to_flat_rows, write_payment_files
from tests.conftest import empty_star

FIELDS = ["posting_month", "reference_month", "municipality_id", "beneficiary_id", "amount"]


def test_published_files_load_into_an_empty_star(spark, golden, tmp_path):
    star = golden[1]
    write_payment_files(to_flat_rows(star), str(tmp_path / "files"))
    raw = read_payment_files(spark, str(tmp_path / "files"))
    assert raw.count() == star.payments.count()
    _, after = load.load_star(spark, raw, empty_star(spark), str(tmp_path / "star"))
    rows = [sorted(map(tuple, s.payments.select(*FIELDS).collect())) for s in (star, after)]
    assert rows[0] == rows[1]


def test_a_value_with_a_line_break_stays_one_row(spark, golden, tmp_path):
    flat = to_flat_rows(golden[1]).limit(3).withColumn("beneficiary_name", F.lit("TWO\r\nLINES"))
    write_payment_files(flat, str(tmp_path / "files"))
    names = [r["beneficiary_name"] for r in read_payment_files(spark, str(tmp_path / "files")).collect()]
    assert names == ["TWO LINES"] * 3


def test_a_stored_star_grows_by_each_batch(spark, golden_staging, tmp_path):
    out = str(tmp_path / "star")
    parts = [golden_staging.where(F.col("line_no") % 2 == i) for i in (0, 1)]
    load.load_star(spark, parts[0], empty_star(spark), out)
    first = read_star(spark, out)
    people, payments = first.beneficiaries.count(), first.payments.count()
    counts, after = load.load_star(spark, parts[1], first, out, grow=True)
    added = {r["table_name"]: r for r in counts.collect()}
    assert added["payments"]["rows_before"] == payments and added["beneficiaries"]["rows_before"] == people
    assert after.payments.count() == payments + load.kept_rows(parts[1]).count()
    for name, key in (("payments", "payment_id"), ("beneficiaries", "beneficiary_id"), ("municipalities", "municipality_id")):
        table = after.table(name)
        assert table.count() == table.select(key).distinct().count() == added[name]["rows_after"]
    assert not spark.sparkContext._jsc.getPersistentRDDs()


@pytest.mark.parametrize("column,value", [("beneficiary_id", "12a"), ("municipality_id", "x9"), ("municipality_id", "7\n")])
def test_bad_keys_fail(spark, golden_staging, column, value):
    bad = golden_staging.limit(1).withColumn(column, F.lit(value)).select(*STAGING.fieldNames())
    step = load.beneficiary_candidates if column == "beneficiary_id" else load.municipality_candidates
    with pytest.raises(PySparkException, match="does not parse"):
        step(bad).collect()


def test_small_changes_are_rounded_once(spark):
    """20,001 people after 20,002 are 0.005 percent fewer, which is 0.00 and not 0.01."""
    months = [(dt.date(2024, 1, 1), 20_001), (dt.date(2024, 2, 1), 20_002)]
    rows = [spark.range(n).select(F.col("id").alias("payment_id"), F.lit(m).alias("posting_month"), F.lit(m).alias("reference_month"),
                                  F.lit(1).alias("municipality_id"), F.col("id").alias("beneficiary_id"),
                                  F.lit(1).cast("decimal(10,2)").alias("amount")) for m, n in months]
    star = Star(payments=rows[0].union(rows[1]).select(*PAYMENTS.fieldNames()), beneficiaries=None,
                municipalities=spark.createDataFrame([(1, "ALFA", "SP")], "municipality_id int, municipality_name string, state string"))
    last = city_vs_state_trend(star, "ALFA").collect()[1]
    assert last["city_change_pct"] == last["state_change_pct"] == 0.0
