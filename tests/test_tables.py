"""Storage jobs: round trips, refusal to overwrite, range scans, CSV and layout."""

import contextlib
import csv
import io as io_text
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from ticketlens.plans import price_jobs, table_jobs
from ticketlens.sources import io
from ticketlens.sources.tables import TableExistsError, TableSource, TableStore


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_append_twice_holds_every_row_twice(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    listings = TableSource(spark, data_dir("sf0.001")).listings()
    once = table_jobs.table_append(spark, data_dir("sf0.001"), target="t", store=store)
    assert _bag(once) == _bag(listings)
    twice = table_jobs.table_append(spark, data_dir("sf0.001"), target="t", store=store)
    assert _bag(twice) == sorted(_bag(listings) * 2, key=repr)


def test_replace_swaps_schema_and_rows(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace("t", spark.range(3).withColumn("x", F.lit("old")))
    got = table_jobs.table_replace(spark, data_dir("odd"), target="t", store=store)
    games = TableSource(spark, data_dir("odd")).games().dropDuplicates(["event_id"])
    assert got.columns == games.columns and _bag(got) == _bag(games)


def test_dated_table_refuses_overwrite(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    first = price_jobs.dated_section_price_table(spark, data_dir("sf0.001"), store=store)
    n = first.count()
    with pytest.raises(TableExistsError):
        price_jobs.dated_section_price_table(spark, data_dir("odd"), store=store)
    assert store.read("section_prices_20260315").count() == n


@pytest.mark.parametrize("parts,lo,hi", [(1, None, None), (4, None, None), (7, 7000000100, 7000000200), (3, 0, 1)])
def test_range_scan_reads_every_row_once(spark, parts, lo, hi):
    got = table_jobs.table_scan(spark, data_dir("odd"), num_partitions=parts, lower=lo, upper=hi)
    assert _bag(got) == _bag(TableSource(spark, data_dir("odd")).listings())


def test_range_bounds_cover_everything():
    ranges = io.range_bounds(0, 100, 4)
    assert ranges[0][0] is None and ranges[-1][1] is None and len(ranges) == 4


def test_csv_export_round_trip(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    got = table_jobs.export_games_csv(spark, data_dir("odd"), store=store)
    files = glob.glob(os.path.join(scratch_dir, "games_csv", "*.csv"))
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["index", "event_id", "event_date", "description"]
    games = TableSource(spark, data_dir("odd")).games().dropDuplicates(["event_id"]).orderBy("event_date", "event_id")
    expected = [(i, g.event_id, g.event_date.strftime("%Y-%m-%dT%H:%M:%SZ"), g.description)
                for i, g in enumerate(games.collect())]
    assert [(r["index"], r.event_id, r.event_date, r.description) for r in got.orderBy("index").collect()] == expected
    assert [int(x[0]) for x in lines[1:]] == list(range(len(expected)))


def test_partitioned_layout_prunes_dates(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    got = table_jobs.partitioned_listings_layout(spark, data_dir("sf0.001"), store=store)
    src = TableSource(spark, data_dir("sf0.001")).listings().withColumn("snapshot_date", F.to_date("query_time"))
    assert _bag(got) == _bag(src.select(*got.columns))
    one_day = got.select("snapshot_date").first()[0]
    buf = io_text.StringIO()
    with contextlib.redirect_stdout(buf):
        got.where(F.col("snapshot_date") == F.lit(one_day)).explain()
    plan = buf.getvalue()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
    for path in glob.glob(os.path.join(scratch_dir, "listings_by_date", "snapshot_date=*", "*.parquet"))[:20]:
        ids = [r.event_id for r in spark.read.parquet(path).collect()]
        assert ids == sorted(ids, key=lambda v: (v is not None, v))


def test_rows_are_numbered_across_ranges(spark, scratch_dir):
    rows = spark.createDataFrame([(i * 7 % 501 or None,) for i in range(500)], "a int").repartition(5)
    got = io.numbered(rows, [F.col("a").asc_nulls_first()], f"{scratch_dir}/parts")
    ordered = sorted([r.a for r in rows.collect()], key=lambda a: (a is not None, a))
    assert [r.a for r in got.orderBy("index").collect()] == ordered
    assert [r["index"] for r in got.select("index").orderBy("index").collect()] == list(range(500))
    assert io.numbered(rows.limit(0), ["a"], f"{scratch_dir}/none").count() == 0
