"""Shared fixtures. Every row the tests build by hand is made up for the tests."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import SparkSession

from shelfwise.sources.schemas import ENRICHED_COLUMNS


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 test tables (no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    zone = tmp_path_factory.mktemp("zone")
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shelfwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(zone))
        .config("spark.sql.warehouse.dir", str(warehouse))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


ENRICHED_DDL = (
    "store bigint, week_date date, is_holiday boolean, dept int, weekly_sales double, "
    "temperature double, fuel_price double, markdown1 double, markdown2 double, "
    "markdown3 double, markdown4 double, markdown5 double, cpi double, unemployment double, "
    "store_type string, store_size int, year int, month int, week_of_year int, "
    "markdown_total double"
)

DEFAULTS = {
    "store": 1, "week_date": date(2022, 3, 4), "is_holiday": False, "dept": 1,
    "weekly_sales": 100.0, "temperature": 50.0, "fuel_price": 3.2, "markdown1": 0.0,
    "markdown2": 0.0, "markdown3": 0.0, "markdown4": 0.0, "markdown5": 0.0, "cpi": 180.0,
    "unemployment": 7.0, "store_type": "A", "store_size": 150000, "year": None, "month": None,
    "week_of_year": None, "markdown_total": 0.0,
}


def enriched_rows(spark, rows):
    """An enriched-shaped table from partial rows; calendar parts follow week_date."""
    out = []
    for r in rows:
        full = {**DEFAULTS, **r}
        d = full["week_date"]
        full["year"] = full["year"] if "year" in r else d.year
        full["month"] = full["month"] if "month" in r else d.month
        full["week_of_year"] = full["week_of_year"] if "week_of_year" in r else d.isocalendar()[1]
        out.append(tuple(full[c] for c in ENRICHED_COLUMNS))
    return spark.createDataFrame(out, ENRICHED_DDL)


def ts(*args):
    return datetime(*args)
