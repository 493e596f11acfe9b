"""Physical plans: filters reach the scan, dimensions are broadcast, no Python runs per row."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from paystar import jobs
from paystar.operators.person_buckets import save_by_person
from paystar.plans import common, people, rollups, spend_change
from paystar.schema import PAYMENTS

REPORTS = ["pareto_by_state", "payment_outliers", "state_statistics", "payment_bands", "top_average_payment",
           "monthly_spend_by_state", "beneficiary_tenure", "amount_quartiles_by_state", "spend_gini_by_state",
           "payment_anomaly_scoring", "state_municipality_rollup", "interstate_moves"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", REPORTS)
def test_no_python_in_plan(spark, data_root, query):
    plan = _plan(getattr(jobs, query)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_year_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.state_statistics(spark, f"{data_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if "payments.parquet" in line][0]
    assert "PushedFilters: [IsNotNull(reference_month), GreaterThanOrEqual(reference_month,2024-01-01), LessThan(" in scan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.payment_bands(spark, f"{data_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if "payments.parquet" in line][0]
    assert "ReadSchema: struct<reference_month:date,municipality_id:int,amount:decimal(10,2)>" in scan


def test_dimension_is_broadcast_not_shuffled(spark, data_root):
    plan = _plan(jobs.pareto_by_state(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_history_opens_one_bucket_by_person(spark, data_root):
    tables = f"{data_root}/sf0.001"
    found = jobs.payment_history_from_buckets(spark, tables)
    # Plans name the buckets only while Spark may not swap the scan for one that splits files; both skip the others.
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    spark.conf.set(setting, "false")
    try:
        plan = _plan(found)
    finally:
        spark.conf.unset(setting)
    assert "SelectedBucketsCount: 1 out of 16" in plan
    rows = found.collect()
    assert rows and sorted(rows) == sorted(jobs.payment_history(spark, tables).collect())


def test_buckets_grow_by_appended_months(spark, golden, tmp_path):
    payments = golden[1].payments
    for months in ("reference_month < '2024-03-01'", "reference_month >= '2024-03-01'"):
        table = save_by_person(payments.where(months), "payments_in_two_steps", str(tmp_path / "payments"), buckets=4)
    assert sorted(table.collect()) == sorted(payments.select(*table.columns).collect())
    totals = table.groupBy("beneficiary_id").count()
    assert totals.count() == payments.select("beneficiary_id").distinct().count()
    assert "Exchange" not in _plan(totals)


def test_tenure_reads_payments_once_and_deals_months_once(spark, golden):
    may, july = dt.date(2024, 5, 1), dt.date(2024, 7, 1)
    paid = [(7, may), (7, dt.date(2024, 5, 20)), (7, july), (7, None), (8, None), (None, may)]
    payments = spark.createDataFrame([(n, may, month, 10, person, Decimal(n)) for n, (person, month) in enumerate(paid)], PAYMENTS)
    found = people.beneficiary_tenure(golden[1].replace(payments=payments))
    plan = _plan(found)
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
    assert sorted(map(tuple, found.collect())) == [
        (7, may, july, 3, 0, 1, Decimal("6.00")), (8, None, None, 1, None, 1, Decimal("4.00"))]


@pytest.mark.parametrize("query", [spend_change.spend_change_drivers, people.repeated_instalments,
                                   rollups.state_municipality_rollup])
def test_people_are_dealt_to_small_tasks_before_grouping(spark, golden, monkeypatch, query):
    star = golden[1]
    rows = sorted(query(star).collect(), key=str)
    monkeypatch.setattr(common, "ROWS_PER_TASK", 2)
    found = query(star)
    grouped, _, read = _plan(found).partition(", REPARTITION_BY_NUM")
    tasks = re.search(r"hashpartitioning\(beneficiary_id.*, (\d+)\)$", grouped)
    assert int(tasks[1]) >= 12 and "Aggregate" not in read
    assert rows and sorted(found.collect(), key=str) == rows
