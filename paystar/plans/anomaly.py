"""Scores of how unusual each payment is, learned from the payments themselves.

Beyond the fixed "more than twice the municipality mean" rule, a payment is
compared with four learned patterns:

* the person's own other payments (leave-one-out mean and deviation),
* the other payments of its municipality and year (leave-one-out),
* how often payments are booked with its posting lag,
* how usual its municipality is for the person.

Repeated instalments for the same person, place and month add to the
score.  All statistics are partial aggregates joined back by key; every
payment is scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions.dates import month_start, months_between_months
from paystar.operators.joins import bounded_broadcast
from paystar.schema import Star
from paystar.session import stored


def _loo_z(value: F.Column, n: str, s: str, ss: str) -> F.Column:
    """z-score of ``value``, in cents, against the other n - 1 values of its group (NULL below 3 values)."""
    n1 = F.col(n) - 1
    mean = (F.col(s) - value) / n1
    var = (F.col(ss) - value * value) / n1 - mean * mean
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    return F.when(F.col(n) >= 3, (value - mean) / F.greatest(sd, F.lit(100.0)))


def payment_anomaly_scoring(star: Star) -> DataFrame:
    """Every payment with its feature scores, a combined ``anomaly_score`` and its main reason."""
    # Sums of whole cents are exact, so no score depends on the order of the rows.
    p = star.payments.select("payment_id", "beneficiary_id", "municipality_id", "posting_month",
                             "reference_month", "amount",
                             (F.col("amount") * 100).cast("double").alias("a"),
                             months_between_months("posting_month", "reference_month").alias("lag_months"),
                             F.year("reference_month").alias("ref_year"), month_start("reference_month").alias("m"))
    sums = [F.count(F.lit(1)).alias("n"), F.sum("a").alias("s"), F.sum(F.col("a") * F.col("a")).alias("ss")]
    # Places and lags share one pass over the payments; its result has a few rows for each municipality.
    booked = stored(p.groupBy("municipality_id", "ref_year", "lag_months").agg(*sums), "booked")
    place = booked.groupBy("municipality_id", "ref_year").agg(
        F.sum("n").alias("mn"), F.sum("s").alias("ms"), F.sum("ss").alias("mss"))
    lag = booked.groupBy("lag_months").agg(F.sum("n").alias("ln"))
    lag = lag.select("lag_months", (-F.log10(F.col("ln") / F.sum("ln").over(Window.partitionBy()))).alias("lag_rarity"))
    person = p.groupBy("beneficiary_id").agg(
        F.count(F.lit(1)).alias("pn"), F.sum("a").alias("ps"), F.sum(F.col("a") * F.col("a")).alias("pss"))
    person_place = p.groupBy("beneficiary_id", "municipality_id").agg(F.count(F.lit(1)).alias("ppn"))
    repeats = p.groupBy("beneficiary_id", "municipality_id", "m").agg(F.count(F.lit(1)).alias("repeats"))
    scored = (p.join(person, "beneficiary_id")
              .join(bounded_broadcast(place), ["municipality_id", "ref_year"])
              .join(bounded_broadcast(lag), "lag_months")
              .join(person_place, ["beneficiary_id", "municipality_id"])
              .join(repeats, ["beneficiary_id", "municipality_id", "m"]))
    z_person = F.coalesce(_loo_z(F.col("a"), "pn", "ps", "pss"), F.lit(0.0))
    z_place = F.coalesce(_loo_z(F.col("a"), "mn", "ms", "mss"), F.lit(0.0))
    novelty = F.when(F.col("pn") >= 3, 1 - F.col("ppn") / F.col("pn")).otherwise(F.lit(0.0))
    features = scored.select(
        "payment_id", "beneficiary_id", "municipality_id", "reference_month", "posting_month", "amount",
        z_person.alias("amount_z_person"), z_place.alias("amount_z_place"), "lag_months", "lag_rarity",
        novelty.alias("place_novelty"), F.col("repeats").cast("bigint"))
    parts = {
        "amount_vs_person": F.greatest(F.col("amount_z_person"), F.lit(0.0)) / 3,
        "amount_vs_place": F.greatest(F.col("amount_z_place"), F.lit(0.0)) / 3,
        "posting_lag": F.col("lag_rarity") / 2,
        "unusual_place": F.col("place_novelty"),
        "repeated_instalment": (F.col("repeats") - 1).cast("double") / 2,
    }
    score = sum(parts.values())
    best = F.greatest(*[F.struct(v.alias("v"), F.lit(k).alias("k")) for k, v in parts.items()])
    return features.select("*", score.alias("anomaly_score"),
                           F.when(best["v"] > 0, best["k"]).alias("main_reason"))
