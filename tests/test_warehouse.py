"""Stored stars that grow: deliveries, withdrawals, versions, months and merges, with stops and repeats.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import subprocess
import sys
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paystar.operators import people
from paystar.plans import exits
from paystar.schema import PAYMENTS, STAGING, read_staging, read_star


def line(file: str, number: int, day: int, person: str | None, name: str | None, tax: str | None = None, code: str = "10",
         amount: str = "600,00", month: str = "2025-01-01", place: str = "ALFA") -> tuple:
    return (file, number, dt.datetime(2025, 2, day), month, month, "MG", code, place, tax, person, name, amount)


def rows(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def delivered(spark, data_root):
    folder = f"{data_root}/sf0.01"
    return read_staging(spark, folder), read_star(spark, folder)


# ---------------------------------------------------------------- files


# ---------------------------------------------------------------- versions

def test_versions_of_separate_deliveries_equal_a_joint_one(spark, delivered, tmp_path):
    staging, star = delivered
    joint = rows(people.extend_versions(spark, str(tmp_path / "joint"), staging, star.beneficiaries))
    cut, root = (F.month("posting_month") == 2) | (F.col("line_no") % 3 == 0), str(tmp_path / "apart")
    for part in (cut, cut, ~cut):  # out of order, repeated, and with files torn apart
        apart = rows(people.extend_versions(spark, root, staging.where(part), star.beneficiaries))
    assert apart == joint


def test_versions_compare_exactly_and_may_return(spark, tmp_path):
    known = spark.createDataFrame([(1, "ANA", None), (2, None, "")], "beneficiary_id long, beneficiary_name string, tax_id string")
    staging = spark.createDataFrame([
        line("a", 1, 1, "1", "ANA"), line("b", 1, 2, "01", "Ana"), line("c", 1, 3, "1", "ANA"), line("c", 2, 3, "1", "ANA", ""),
        line("b", 9, 3, "1", "X"), line("a", 2, 1, "2", "BIA"), line("a", 3, 1, "", "LIA"), line("a", 4, 1, "3", "CAIO")], STAGING)
    day = [dt.datetime(2025, 2, d) for d in range(4)[1:]]
    assert rows(people.extend_versions(spark, str(tmp_path / "v"), staging, known)) == sorted([
        (1, 1, "ANA", None, None, day[1]), (1, 2, "Ana", None, day[1], day[2]), (1, 3, "ANA", "", day[2], None),
        (2, 1, None, "", None, day[0]), (2, 2, "BIA", None, day[0], None), (3, 1, "CAIO", None, day[0], None)], key=repr)


# ---------------------------------------------------------------- months


# ---------------------------------------------------------------- people registered twice, and lines without an id

def plain_key(name: str | None, tax: str | None) -> tuple | None:
    if name is None or tax is None or not name.strip() or not tax.strip(" "):
        return None
    letters = "".join(c for c in unicodedata.normalize("NFD", name.upper()) if not unicodedata.combining(c))
    return " ".join(letters.split()), tax.strip(" ")


# ---------------------------------------------------------------- corrections


# ---------------------------------------------------------------- chance of leaving

def test_exit_risk_tells_leavers_apart_and_ignores_later_postings(spark, data_root):
    payments = read_star(spark, f"{data_root}/sf0.1").payments
    risk = exits.programme_exit_risk(payments)
    accuracy = exits.exit_accuracy(risk).first()
    print(accuracy)
    assert accuracy["mean_left"] > 1.2 * accuracy["mean_stayed"] and accuracy["right_order"] > 0.6
    assert risk.where("exit_probability is null or exit_probability not between 0 and 1").isEmpty()
    as_of = accuracy["as_of_month"]
    known = payments.where((F.trunc("posting_month", "month") <= F.lit(as_of)) & (F.trunc("reference_month", "month") <= F.lit(as_of)))
    then = exits.programme_exit_risk(known).where(F.col("as_of_month") == F.lit(as_of)).select("beneficiary_id", F.col("exit_probability").alias("then"))
    both = risk.where(F.col("as_of_month") == F.lit(as_of)).join(then, "beneficiary_id")
    assert both.count() == then.count() and both.where("exit_probability <> then").isEmpty()


def test_exit_risk_without_history(spark):
    one = spark.createDataFrame([(1, dt.date(2024, 5, 1), dt.date(2024, 5, 20), 1, 7, Decimal("5.00"))] * 2, PAYMENTS)
    assert rows(exits.programme_exit_risk(one)) == [(7, dt.date(2024, 5, 1), None, 0.5)]
    assert exits.programme_exit_risk(one.limit(0)).isEmpty()


# ---------------------------------------------------------------- recodes, and sessions without settings

def plain_recodes(codes: set, requests: dict) -> dict:
    """Judge requests one after the other: (accepted, municipalities moved) by request."""
    out = {}
    for number, pairs in sorted(requests.items()):
        moves = dict(pairs)
        after = [moves.get(c, c) for c in codes]
        out[number] = (len(moves) == len(set(pairs)) and len(set(after)) == len(after), 0)
        if out[number][0]:
            out[number] = (True, sum(moves.get(c, c) != c for c in codes))
            codes = set(after)
    return out


def test_jobs_need_no_checkpoint_folder_in_a_local_session(data_root, tmp_path):
    script = """
import sys
from pyspark.sql import SparkSession
from paystar import jobs
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
assert not spark.conf.get("spark.checkpoint.dir", None)
for job in (jobs.median_from_counts, jobs.apply_count_delta, jobs.apply_removal_requests, jobs.counter_drift):
    job(spark, sys.argv[1]).collect()
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", script, f"{data_root}/sf0.001"], check=True, cwd=root, timeout=300,
                   env={**os.environ, "SPARK_CONF_DIR": str(tmp_path)})
