"""Shared fixtures: one local session, the test-data folder and a hand-built golden star."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from paystar.operators.load import load_star
from paystar.schema import BENEFICIARIES, MUNICIPALITIES, PAYMENTS, STAGING, Star
from paystar.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    builder = SparkSession.builder.master("local[*]").appName("paystar-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = str(tmp_path_factory.mktemp("checkpoints"))
        session.sparkContext.setCheckpointDir(folder)
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


# One raw row per listed month; a bare month number is that month of 2024.
# Invented people and places; each row's purpose is noted beside it.
GOLDEN_ROWS = [
    # (person id, name, code, municipality, state, reference months, amount)
    ("1", "ANA", "10", "ALFA", "MG", ["2023-12"], "600,00"),          # back pay, posted 2024-01
    ("1", "ANA", "10", "ALFA", "MG", [1, 2, 3, 4, 5, 6], "600,00"),   # six consecutive months
    ("2", "BIA", "10", "ALFA", "MG", [1, 2, 3, 4, 5, 7], "700,00"),   # six months with a gap, on the cutoff
    ("3", "CAIO", "10", "ALFA", "MG", [1, 2, 3, 4, 5, 6, 7], "600,00"),  # seven months
    ("4", "DORA", "10", "ALFA", "MG", [2], "3000,00"),               # outlier
    ("4", "DORA M", "11", "BETA", "MG", [6], "700,01"),              # moves; conflicting name
    ("5", "EDU", "11", "BETA", "MG", [1, 1], "600,00"),              # duplicate facts are kept
    ("6", "FABI", "12", "GAMA", "MG", [1], "600,00"),                # namesake municipality
    ("7", "GIL", "13", "GAMA", "MG", [1], "600,00"),                 # namesake municipality
    ("8", "HUGO", "20", "DELTA", "BA", [1, 2], "300,00"),            # sets the mean to 600
    ("8", "HUGO", "20", "DELTA", "BA", [6], "1200,00"),              # exactly twice the mean
    ("9", "IVO", "21", "EPSILON", "BA", [6], "600,00"),              # rank tie
    ("10", "JU", "30", "ZETA", "DF", [1], "900,00"),                 # single payment; excluded state
    ("11", "KAI", "40", "ETA", "SP", [3], "400,00"),
    ("11", "KAI", "40", "ETA", "SP", [4], "500,00"),
    ("", "LIA", "50", "TETA", "RJ", [1], "600,00"),                  # blank id: municipality without payments
    (None, "MEL", "10", "ALFA", "MG", [1], "600,00"),                # NULL id: dropped
]


def golden_staging_rows() -> list[tuple]:
    rows, line = [], 0
    received = dt.datetime(2024, 8, 5, 12, 0, 0)
    for pid, name, code, place, state, months, amount in GOLDEN_ROWS:
        for m in months:
            ref = f"{m}-01" if isinstance(m, str) else f"2024-{m:02d}-01"
            posted = "2024-01-01" if ref.startswith("2023") else ref
            line += 1
            rows.append(("golden.csv", line, received, posted, ref, state, code, place, None, pid, name, amount))
    return rows


def empty_star(spark: SparkSession) -> Star:
    return Star(payments=spark.createDataFrame([], PAYMENTS),
                municipalities=spark.createDataFrame([], MUNICIPALITIES),
                beneficiaries=spark.createDataFrame([], BENEFICIARIES))


@pytest.fixture(scope="session")
def golden_staging(spark):
    return spark.createDataFrame(golden_staging_rows(), STAGING)


@pytest.fixture(scope="session")
def golden(spark, golden_staging, tmp_path_factory):
    """The golden batch loaded into an empty star: (load result rows, star after)."""
    out = str(tmp_path_factory.mktemp("golden") / "star")
    result, star = load_star(spark, golden_staging, empty_star(spark), out)
    return {r["table_name"]: r for r in result.collect()}, star
