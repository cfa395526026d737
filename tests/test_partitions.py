"""Large listing tables are dealt out once, to more tasks when there are more rows."""

import datetime as dt

import pytest

from tests.conftest import data_dir
from ticketlens.operators import partitions
from ticketlens.plans import table_jobs
from ticketlens.sources import schemas
from ticketlens.sources.tables import TableSource


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 50)


def test_scan_has_more_ranges_for_more_rows(spark, small_tasks):
    rows = TableSource(spark, data_dir("sf0.001")).listings().count()
    scan = table_jobs.table_scan(spark, data_dir("sf0.001"))
    assert scan.rdd.getNumPartitions() > max(8, rows // 100)
    assert scan.count() == rows


def followed(spark):
    """One seat in three snapshots, with repeats and an unknown price; made up for the tests."""
    asked = [(1, "30"), (1, "20.5"), (1, "N/A"), (2, None), (3, "25"), (3, "25"), (3, "n/a")]
    rows = [(i, 7, price, dt.datetime(2026, 3, day), "A", "1", "Lower 101", "Lower") for i, (day, price) in enumerate(asked)]
    return spark.createDataFrame(rows, schemas.LISTINGS).repartition(3)
