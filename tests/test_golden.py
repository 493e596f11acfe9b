"""Hand-built golden batch: load it into an empty star and check every report.

Expected values were worked out by hand from the report definitions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from paystar.plans import reports


def approx(value, places=4):
    return None if value is None else round(float(value), places)


def test_load_counts(golden):
    result, star = golden
    assert result["municipalities"]["rows_added"] == 9
    assert result["beneficiaries"]["rows_added"] == 11
    assert result["payments"]["rows_added"] == 33
    assert star.payments.agg(F.sum("amount")).first()[0] == Decimal("22900.01")
    dora = star.beneficiaries.where("beneficiary_id = 4").first()
    assert dora["beneficiary_name"] == "DORA"


def test_payment_history(golden):
    _, star = golden
    rows = reports.payment_history(star, 1, 10, 2024).collect()
    assert len(rows) == 7
    assert tuple(rows[0]) == ("ANA", Decimal("600.00"), False, "12-2023", True, "12-2023")
    assert all(r["in_year"] and not r["is_retroactive"] and r["retroactive_label"] is None for r in rows[1:])


def test_pareto_by_state(golden):
    _, star = golden
    rows = [(r[0], approx(r[1]), approx(r[2]), approx(r[3]), approx(r[4]), approx(r[5]))
            for r in reports.pareto_by_state(star, 2024).collect()]
    assert rows[0] == ("MG", 18100.01, 81.1659, 81.1659, 2585.7157, 4525.0025)
    assert rows[1] == ("BA", 2400.0, 10.7623, 91.9283, 1200.0, 1200.0)
    assert sorted(rows[2:]) == [("DF", 900.0, 4.0359, 100.0, 900.0, 900.0), ("SP", 900.0, 4.0359, 100.0, 900.0, 900.0)]


def test_city_vs_state_trend(golden):
    _, star = golden
    rows = [tuple(r) for r in reports.city_vs_state_trend(star, "ALFA", "MG", 2024).collect()]
    assert rows == [("2024-01", 3, 2.0, 0.0, 0.0), ("2024-02", 4, 4.0, 33.33, 166.67),
                    ("2024-03", 3, 3.0, -25.0, -25.0), ("2024-04", 3, 3.0, 0.0, 0.0),
                    ("2024-05", 3, 3.0, 0.0, 0.0), ("2024-06", 2, 2.0, -33.33, -50.0),
                    ("2024-07", 2, 2.0, 0.0, 33.33)]


def test_continuous_dependency(golden):
    _, star = golden
    assert tuple(reports.continuous_dependency(star, "ALFA", "MG", 2024).first()) == (4, 2, Decimal("50.00"))
    assert tuple(reports.continuous_dependency(star, "ALFA", "MG", 2024, 5).first()) == (4, 0, Decimal("0.00"))
    assert tuple(reports.continuous_dependency(star, "NOWHERE", "MG", 2024).first()) == (0, 0, None)


def test_payment_outliers(golden):
    _, star = golden
    rows = [tuple(r) for r in reports.payment_outliers(star, 2024).collect()]
    assert rows == [("DORA", "ALFA", "MG", Decimal("3000.00"), 750.0)]


def test_high_volume_municipalities(golden):
    _, star = golden
    rows = [tuple(r) for r in reports.high_volume_municipalities(star, 1800).collect()]
    assert rows == [("ALFA", "MG", Decimal("15600.00"), 4), ("BETA", "MG", Decimal("1900.01"), 2)]


def test_capital_vs_interior(golden):
    _, star = golden
    rows = sorted(tuple(r) for r in reports.capital_vs_interior(star, "MG", "BETA", 2024).collect())
    assert rows == [("capital", Decimal("1900.01"), 2), ("interior", Decimal("16200.00"), 6)]


def test_beneficiary_change(golden):
    _, star = golden
    rows = [tuple(r) for r in reports.beneficiary_change(star).collect()]
    assert rows == [("BA", 1, 2, 1), ("DF", 1, 0, -1), ("MG", 6, 3, -3)]


def test_median_beneficiaries(golden):
    _, star = golden
    rows = [tuple(r) for r in reports.median_beneficiaries(star, ["DF"]).collect()]
    assert rows[0] == ("MG", 2.0) and sorted(rows[1:]) == [("BA", 1.0), ("SP", 1.0)]


def test_top_average_payment(golden):
    _, star = golden
    rows = [(r[0], r[1], r[2], r[3], approx(r[4])) for r in reports.top_average_payment(star, ["BA"], 2024, 4).collect()]
    assert rows == [("focus", 1, "DELTA", "BA", 600.0), ("focus", 1, "EPSILON", "BA", 600.0),
                    ("national", 1, "ZETA", "DF", 900.0), ("national", 2, "ALFA", "MG", 750.0),
                    ("national", 3, "BETA", "MG", 633.3367), ("national", 4, "DELTA", "BA", 600.0)]


def test_payment_bands(golden):
    _, star = golden
    rows = sorted((r[0], r[1], r[2], r[3], approx(r[4])) for r in reports.payment_bands(star, ["BA"], 2024).collect())
    assert rows == [("focus", 4, 3, 1, 25.0), ("other", 28, 25, 3, 10.7143)]


def test_state_statistics(golden):
    _, star = golden
    rows = [(r[0], float(r[1]), float(r[2]), approx(r[3]), approx(r[4])) for r in reports.state_statistics(star).collect()]
    assert rows == [("DF", 900.0, 900.0, 900.0, None), ("MG", 600.0, 3000.0, 724.0004, 476.3402),
                    ("BA", 300.0, 1200.0, 600.0, 424.2641), ("SP", 400.0, 500.0, 450.0, 70.7107)]


@pytest.mark.parametrize("field,value,expected", [
    ("amount", "1,005", Decimal("1.01")),
    ("amount", "612,345", Decimal("612.35")),
    ("amount", "600", Decimal("600.00")),
    ("beneficiary_id", "007", 7),
    ("reference_month", "2024-1-1", dt.date(2024, 1, 1)),
])
def test_single_value_parses(spark, field, value, expected):
    from paystar.operators.load import build_payments
    from paystar.schema import STAGING
    from tests.conftest import golden_staging_rows
    row = list(golden_staging_rows()[0])
    row[STAGING.fieldNames().index(field)] = value
    got = build_payments(spark.createDataFrame([tuple(row)], STAGING)).first()[field]
    assert got == expected


def test_failed_load_writes_nothing(spark, tmp_path):
    from paystar.operators.load import LoadError, load_star
    from paystar.schema import STAGING
    from tests.conftest import empty_star, golden_staging_rows
    rows = golden_staging_rows()
    bad = list(rows[3])
    bad[STAGING.fieldNames().index("amount")] = "1.234,56"
    staging = spark.createDataFrame(rows[:3] + [tuple(bad)], STAGING)
    with pytest.raises(LoadError):
        load_star(spark, staging, empty_star(spark), str(tmp_path / "star"))
    assert not (tmp_path / "star").exists()
