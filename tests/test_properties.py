"""Properties and brute-force checks of the operators that have no single reference statement."""

from __future__ import annotations

import datetime
import unicodedata
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paystar.operators.load import add_new_beneficiaries, add_new_municipalities, assign_payment_ids, build_payments
from paystar.operators.ordered import cumulative_by_group, exact_quantiles
from paystar.plans import quality
from paystar.plans.monthly import monthly_spend_by_state
from paystar.plans.reports import median_beneficiaries
from paystar.schema import BENEFICIARIES, MUNICIPALITIES, PAYMENTS, Star, read_staging, read_star


@pytest.fixture(scope="module")
def star(spark, data_root):
    return read_star(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def staging(spark, data_root):
    return read_staging(spark, f"{data_root}/sf0.01")


def test_payment_ids_unique_above_start_and_partition_free(staging):
    typed = build_payments(staging)
    a = assign_payment_ids(typed, 1000, rows_per_bucket=500)
    b = assign_payment_ids(typed.repartition(17).sortWithinPartitions(F.rand(3)), 1000, rows_per_bucket=500)
    ids = a.select("payment_id").collect()
    assert len(ids) == typed.count() == len({r[0] for r in ids})
    assert min(r[0] for r in ids) > 1000
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(map(tuple, a.drop("payment_id").collect())) == sorted(map(tuple, typed.collect()))


def test_dimension_inserts_are_idempotent(star, staging):
    m = add_new_municipalities(staging, star.municipalities)
    assert m.groupBy("municipality_id").count().where("count > 1").count() == 0
    assert add_new_municipalities(staging, m).count() == m.count()
    b = add_new_beneficiaries(staging, star.beneficiaries)
    assert b.groupBy("beneficiary_id").count().where("count > 1").count() == 0
    assert add_new_beneficiaries(staging, b).count() == b.count()


def test_prefix_sums_across_many_range_slices(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.integers(0, 5, 3000), "o": rng.permutation(3000), "v": rng.integers(1, 9, 3000)})
    got = cumulative_by_group(spark.createDataFrame(pdf), ["g"], "o", ["v"], rows_per_range=97).toPandas()
    want = pdf.sort_values(["g", "o"]).assign(cum_v=lambda d: d.groupby("g")["v"].cumsum())
    merged = got.merge(want, on=["g", "o", "v"], suffixes=("", "_want"))
    assert len(merged) == 3000 and (merged["cum_v"] == merged["cum_v_want"]).all()


def test_exact_quantiles_across_slices_match_numpy(spark):
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"g": rng.integers(0, 4, 2500), "x": rng.integers(0, 400, 2500) * 0.5})
    got = exact_quantiles(spark.createDataFrame(pdf), ["g"], "x", {"q1": 0.25, "m": 0.5, "q3": 0.75},
                          rows_per_range=40).toPandas().set_index("g")
    for g, part in pdf.groupby("g"):
        for name, p in {"q1": 0.25, "m": 0.5, "q3": 0.75}.items():
            assert got.loc[g, name] == pytest.approx(np.quantile(part["x"], p))
        assert got.loc[g, "n"] == len(part)


def _py_name(value):
    if value is None:
        return None
    text = "".join(c for c in unicodedata.normalize("NFD", value) if not unicodedata.combining(c))
    return " ".join(text.upper().split())


def _py_tax(value):
    return value.strip() or None if value is not None else None


@pytest.fixture(scope="module")
def people(spark, star):
    # Made-up people registered twice, with case, accent and spacing variants.
    extra = spark.createDataFrame([
        (90000000001, "JOSÉ  DA SILVA", " 123.456.789-00"), (90000000002, "jose da silva", "123.456.789-00"),
        (90000000003, "JOSE DA SILVA ", "***.111.222-**"), (90000000004, "MARIA", "123.456.789-00"),
        (90000000005, "ANA", None), (90000000006, "ÂNA", ""), (90000000007, None, "999.888.777-66"),
        (90000000008, "PEDRO", "999.888.777-66"),
    ], "beneficiary_id bigint, beneficiary_name string, tax_id string")
    return star.beneficiaries.unionByName(extra)


def test_possible_duplicates_match_brute_force(people):
    rows = people.toPandas()
    groups = defaultdict(list)
    for bid, name, tax in rows.itertuples(index=False):
        key = (_py_name(name), _py_tax(tax))
        if key[0] is not None and key[1] is not None:
            groups[key].append(bid)
    want = sorted((a, b, k[0], k[1]) for k, ids in groups.items() for a in ids for b in ids if a < b)
    got = sorted(map(tuple, quality.possible_duplicate_beneficiaries(people).collect()))
    assert got == want and (90000000001, 90000000002, "JOSE DA SILVA", "123.456.789-00") in got


def test_name_clusters_match_union_find(people):
    rows = people.toPandas()
    parent = {bid: bid for bid in rows["beneficiary_id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for bid, name, tax in rows.itertuples(index=False):
        if _py_name(name) is not None:
            by_key[("n", _py_name(name))].append(bid)
        t = _py_tax(tax)
        if t is not None and "*" not in t:
            by_key[("t", t)].append(bid)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for bid in parent:
        members[find(bid)].append(bid)
    want = sorted((bid, min(m), len(m)) for m in members.values() if len(m) > 1 for bid in m)
    got = sorted(map(tuple, quality.beneficiary_name_clusters(people).collect()))
    assert got == want
    cluster = {b: c for b, c, _ in got}
    assert cluster[90000000001] == cluster[90000000004] == cluster[90000000003]
    assert cluster[90000000007] == cluster[90000000008]


def test_cluster_payment_summary_matches_brute_force(spark, star):
    clusters = quality.beneficiary_name_clusters(star.beneficiaries).toPandas()
    got = quality.cluster_payment_summary(star, spark.createDataFrame(clusters)).toPandas().set_index("cluster_id")
    pay = star.payments.select("beneficiary_id", "municipality_id", "reference_month", "amount").toPandas()
    dim = star.municipalities.select("municipality_id", "state").toPandas()
    rows = pay.merge(dim, on="municipality_id", how="left").merge(clusters, on="beneficiary_id")
    rows["month"] = rows["reference_month"].map(lambda d: d.replace(day=1))
    assert set(got.index) == set(rows["cluster_id"])
    for cid, part in rows.groupby("cluster_id"):
        g = got.loc[cid]
        ids_per_month = part.groupby("month")["beneficiary_id"].nunique()
        assert g["paid_ids"] == part["beneficiary_id"].nunique()
        assert g["cluster_size"] == part["cluster_size"].iloc[0]
        assert g["payments"] == len(part)
        assert g["total_amount"] == part["amount"].sum()
        assert (g["first_month"], g["last_month"]) == (part["month"].min(), part["month"].max())
        assert g["states"] == part["state"].nunique()
        assert g["overlapping_months"] == (ids_per_month >= 2).sum()


def test_cluster_payment_summary_on_built_rows(spark):
    """Made-up people: ids 1 and 2 share a tax id, 3 and 4 a name; 4 is never paid, 5 is alone."""
    from decimal import Decimal as D
    d = datetime.date
    people = spark.createDataFrame([(1, "ANA SOUZA", "123"), (2, "Ana  Souza ", "123"), (3, "JOSÉ LIMA", None),
                                    (4, "jose lima", "***9"), (5, "RUI", "555")], BENEFICIARIES)
    places = spark.createDataFrame([(10, "A", "SP"), (20, "B", "RJ")], MUNICIPALITIES)
    payments = spark.createDataFrame([
        (1, d(2024, 1, 1), d(2024, 1, 1), 10, 1, D("100.00")),
        (2, d(2024, 1, 1), d(2024, 1, 15), 20, 2, D("100.00")),   # same month, other id: an overlap
        (3, d(2024, 2, 1), d(2024, 2, 1), 10, 1, D("50.00")),
        (4, d(2024, 2, 1), d(2024, 2, 1), 10, 1, D("50.00")),     # repeated row, kept
        (5, d(2024, 3, 1), d(2024, 3, 1), 99, 3, D("70.00")),     # code missing from the dimension
        (6, d(2024, 3, 1), d(2024, 3, 1), 10, 5, D("10.00")),
    ], PAYMENTS)
    star = Star(payments=payments, municipalities=places, beneficiaries=people)
    clusters = quality.beneficiary_name_clusters(people)
    got = {r["cluster_id"]: r.asDict() for r in quality.cluster_payment_summary(star, clusters).collect()}
    assert set(got) == {1, 3}
    assert got[1] == {"cluster_id": 1, "cluster_size": 2, "paid_ids": 2, "payments": 4, "total_amount": D("300.00"),
                      "first_month": d(2024, 1, 1), "last_month": d(2024, 2, 1), "states": 2,
                      "overlapping_months": 1}
    assert got[3]["paid_ids"] == 1 and got[3]["states"] == 0 and got[3]["overlapping_months"] == 0
