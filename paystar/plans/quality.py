"""People registered twice: matching pairs and transitive clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.functions.text import normalize_name, normalize_tax_id, unmasked_tax_id
from paystar.operators.graph import connected_components
from paystar.operators.joins import bounded_broadcast, with_municipality
from paystar.schema import Star


def _keys(beneficiaries: DataFrame) -> DataFrame:
    return beneficiaries.select("beneficiary_id", normalize_name("beneficiary_name").alias("name_key"),
                                normalize_tax_id("tax_id").alias("tax_key"))


def possible_duplicate_beneficiaries(beneficiaries: DataFrame) -> DataFrame:
    """Pairs of ids with the same normalized name and the same trimmed, non-empty tax id.

    An equi-join on both keys: only ids sharing a name and a tax id meet, and
    the result is the set of such pairs.
    """
    keyed = _keys(beneficiaries).where(F.col("name_key").isNotNull() & F.col("tax_key").isNotNull())
    a = keyed.select(F.col("beneficiary_id").alias("beneficiary_id_a"), "name_key", "tax_key")
    b = keyed.select(F.col("beneficiary_id").alias("beneficiary_id_b"), "name_key", "tax_key")
    return (a.join(b, ["name_key", "tax_key"]).where(F.col("beneficiary_id_a") < F.col("beneficiary_id_b"))
            .select("beneficiary_id_a", "beneficiary_id_b", "name_key", "tax_key"))


def beneficiary_name_clusters(beneficiaries: DataFrame) -> DataFrame:
    """Ids linked through shared normalized names or shared unmasked tax ids, transitively."""
    keyed = beneficiaries.select("beneficiary_id", normalize_name("beneficiary_name").alias("n"),
                                 unmasked_tax_id("tax_id").alias("t"))
    edges = (keyed.where(F.col("n").isNotNull()).select("beneficiary_id", F.concat(F.lit("n:"), "n").alias("key"))
             .unionByName(keyed.where(F.col("t").isNotNull())
                          .select("beneficiary_id", F.concat(F.lit("t:"), "t").alias("key"))))
    # Keys held by one id link nothing; dropping them keeps the graph small.
    shared = edges.join(edges.groupBy("key").count().where("count > 1").select("key"), "key", "left_semi")
    components = connected_components(shared, item="beneficiary_id", key="key")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .select("beneficiary_id", F.col("component").alias("cluster_id"), "cluster_size"))


def cluster_payment_summary(star: Star, clusters: DataFrame) -> DataFrame:
    """Payments of each cluster of ids that look like one person, seen as one person.

    ``clusters`` is the output of ``beneficiary_name_clusters``.  Per cluster:
    how many of its ids were paid, payments, total amount, first and last
    reference month, states paid in, and ``overlapping_months``: reference
    months in which two or more of its ids were paid, the sign of a person
    paid twice under two registrations.  Clusters none of whose ids was paid
    are left out.

    The cluster map has one row per clustered id, so it is joined by shuffle
    unless its estimated size is small; payments are first reduced to one
    row per (id, month, state) before the cluster grouping.
    """
    paid = (with_municipality(star.payments, star.municipalities, how="left")
            .groupBy("beneficiary_id", F.trunc("reference_month", "month").alias("month"), "state")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")))
    rows = paid.join(bounded_broadcast(clusters.select("beneficiary_id", "cluster_id", "cluster_size")),
                     "beneficiary_id")
    per_month = rows.groupBy("cluster_id", "month").agg(
        F.count_distinct("beneficiary_id").alias("ids_paid"))
    overlaps = per_month.groupBy("cluster_id").agg(
        F.count_if(F.col("ids_paid") >= 2).alias("overlapping_months"))
    totals = rows.groupBy("cluster_id").agg(
        F.first("cluster_size").alias("cluster_size"),
        F.count_distinct("beneficiary_id").alias("paid_ids"),
        F.sum("payments").alias("payments"),
        F.sum("amount").alias("total_amount"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("state").alias("states"))
    return (totals.join(overlaps, "cluster_id")
            .select("cluster_id", "cluster_size", "paid_ids", "payments", "total_amount", "first_month",
                    "last_month", "states", "overlapping_months"))
