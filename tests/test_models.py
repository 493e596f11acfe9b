"""Held-out checks of the forecast and of the anomaly scores."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paystar.plans.anomaly import payment_anomaly_scoring
from paystar.plans.forecast import forecast_backtest, forecast_from_cube, posting_cube, spend_forecast_by_state
from paystar.plans.monthly import monthly_spend_by_state
from paystar.schema import read_star


@pytest.fixture(scope="module")
def star(spark, data_root):
    return read_star(spark, f"{data_root}/sf0.01")


def test_forecast_beats_naive_on_held_out_months(star):
    """Forecast from payments booked up to 2024-06 against the final spend of 2024-07..09."""
    as_of = dt.date(2024, 6, 1)
    fc = spend_forecast_by_state(star, horizon=3, as_of=as_of)
    actual = monthly_spend_by_state(star).select("state", "month", F.col("total_amount").cast("double").alias("y"))
    joined = fc.join(actual, ["state", "month"])
    # A small state may have no payment at all in some held-out month.
    assert joined.count() >= 0.9 * fc.count() > 0
    err = joined.agg(F.sum(F.abs(F.col("forecast_amount") - F.col("y"))) / F.sum("y")).first()[0]
    # Naive: repeat the last month that was settled (six months of back pay) at the cut.
    settled = actual.where(F.col("month") == dt.date(2023, 12, 1)).select("state", F.col("y").alias("base"))
    naive = (joined.join(settled, "state")
             .agg(F.sum(F.abs(F.col("base") - F.col("y"))) / F.sum("y")).first()[0])
    assert err < 0.15 and err < naive
    assert joined.where(F.col("lower_amount") > F.col("upper_amount")).count() == 0


def test_backtest_replays_the_forecast_from_each_origin(star):
    """Many origins over one aggregate give the same forecasts as one run per origin."""
    origins = [dt.date(2023, 9, 1), dt.date(2024, 2, 1)]
    many = forecast_from_cube(posting_cube(star), origins).toPandas()
    for origin in origins:
        one = spend_forecast_by_state(star, as_of=origin).toPandas().sort_values(["state", "month"])
        part = many[many["origin"] == origin].sort_values(["state", "month"])
        assert list(part["state"]) == list(one["state"]) and list(part["month"]) == list(one["month"])
        for col in ("forecast_amount", "lower_amount", "upper_amount"):
            assert np.allclose(part[col].to_numpy(), one[col].to_numpy(), rtol=1e-9)


def test_backtest_scores_against_final_spend(star):
    report = forecast_backtest(star, horizon=2).toPandas()
    overall = report[report["step"].isna()].iloc[0]
    assert overall["origins"] > 0 and 0.8 <= overall["band_coverage"] <= 1  # nine in ten are aimed at
    # Brute force for one state and step: replay the scored origins one by one.
    actual = monthly_spend_by_state(star).select("state", "month", F.col("total_amount").cast("double").alias("y"))
    row = report[(report["state"] == "SP") & (report["step"] == 1)].iloc[0]
    span = star.payments.agg(F.min("reference_month"), F.max("posting_month")).first()
    months = [d.date() for d in pd.date_range(span[0].replace(day=1), span[1], freq="MS")]
    settled = months[-7]  # the last month with six months of back pay behind it
    errors, totals = 0.0, 0.0
    scored = 0
    for origin in [m for m in months[6:] if m < settled]:
        fc = spend_forecast_by_state(star, horizon=1, as_of=origin).where(F.col("state") == "SP")
        got = fc.join(actual, ["state", "month"]).first()
        if got is not None:
            errors += abs(got["forecast_amount"] - got["y"])
            totals += got["y"]
            scored += 1
    assert row["origins"] == scored
    assert row["wape"] == pytest.approx(errors / totals, rel=1e-9)


def test_injected_anomalies_rank_at_the_top(spark, star):
    """Made-up odd payments (ten times the usual amount, a far-away place) must score high."""
    picked = star.payments.orderBy(F.xxhash64("payment_id")).limit(25).select("payment_id")
    odd = (star.payments.join(picked, "payment_id", "left_semi")
           .select((F.col("payment_id") + 10_000_000).alias("payment_id"), "posting_month", "reference_month",
                   F.lit(9999).alias("municipality_id"), "beneficiary_id",
                   (F.col("amount") * 10).cast("decimal(10,2)").alias("amount")))
    scored = payment_anomaly_scoring(star.replace(payments=star.payments.unionByName(odd)))
    assert scored.count() == star.payments.count() + 25
    ranked = scored.select("payment_id", F.percent_rank().over(Window.orderBy("anomaly_score")).alias("pr"))
    injected = ranked.where(F.col("payment_id") >= 10_000_000).agg(F.min("pr"), F.avg("pr")).first()
    assert injected[1] > 0.99 and injected[0] > 0.95
