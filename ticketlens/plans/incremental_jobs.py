"""Incremental refresh of the stored section statistics with newly ingested snapshots.

Stored alongside the statistics is their exact partial form (count, sum and sum
of squares of cents, min, max) per game, section number and snapshot date, both
partitioned by snapshot date. New rows are reduced to partials, merged only into
the groups they touch, and only the snapshot-date partitions holding those groups
are rewritten (dynamic partition overwrite); all other partitions stay as stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import prices
from ticketlens.plans.ingest_jobs import ingest_listing_rows
from ticketlens.sources.io import clustered_by_date
from ticketlens.sources.tables import TableSource, TableStore
from ticketlens.streaming.landing import BATCH_COLUMN

KEYS = ["event_id", "section_number", "query_date"]


def _by_date(df: DataFrame) -> DataFrame:
    """Few files per snapshot date: rows range-clustered on (date, game) before a partitioned write."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return clustered_by_date(df, "query_date", "event_id", n)


def build_section_tables(store: TableStore, listings: DataFrame, games: DataFrame,
                         price_is_numeric: bool = False) -> None:
    """Initial stored partials and statistics, both partitioned by snapshot date."""
    partials = store.replace(
        "section_price_partials", _by_date(prices.partial_statistics(listings, price_is_numeric=price_is_numeric)),
        partition_by=["query_date"],
    )
    store.replace(
        "section_prices", _by_date(prices.statistics_from_partials(partials, games, keep_query_date=True)),
        partition_by=["query_date"],
    )


def _overwrite_partitions(store: TableStore, name: str, staged: DataFrame) -> None:
    _by_date(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "query_date"
    ).parquet(store.path(name))


def _record(store: TableStore, refresh: str, step: str) -> None:
    """Note that ``step`` of a refresh is complete."""
    row = store.spark.range(1).select(F.lit(refresh).alias("refresh"), F.lit(step).alias("step"))
    store.append("refresh_steps", row.coalesce(1))


def _steps(store: TableStore, step: str) -> set[str]:
    """The refreshes that have completed ``step``."""
    if not store.exists("refresh_steps"):
        return set()
    return {r["refresh"] for r in store.read("refresh_steps").where(F.col("step") == step).select("refresh").collect()}


def _stage(store: TableStore, new_rows: DataFrame, games: DataFrame, price_is_numeric: bool) -> None:
    """Write the new content of every partition that ``new_rows`` touch, beside the stored tables."""
    new_partials = store.replace(
        "new_section_partials", prices.partial_statistics(new_rows, price_is_numeric=price_is_numeric)
    )
    # The snapshot dates of one refresh are few; they select the partitions to rewrite.
    dates = [r["query_date"] for r in new_partials.select("query_date").distinct().collect()]
    in_dates = F.col("query_date").isin(dates)
    stored = store.read("section_price_partials").where(in_dates)
    touched = new_partials.select(*KEYS)
    merged = prices.merge_partials(stored.join(touched, KEYS, "left_semi"), new_partials)
    kept_partials = stored.join(touched, KEYS, "left_anti")
    store.replace("staged_section_price_partials", kept_partials.unionByName(merged.select(*kept_partials.columns)))
    updated = prices.statistics_from_partials(merged, games, keep_query_date=True)
    kept_stats = store.read("section_prices").where(in_dates).join(touched, KEYS, "left_anti")
    store.replace("staged_section_prices", kept_stats.unionByName(updated.select(*kept_stats.columns)))


def fold_new_rows(store: TableStore, new_rows: DataFrame, games: DataFrame, price_is_numeric: bool = True,
                  refresh: str | None = None) -> DataFrame:
    """Merge new listing rows into the stored partials and statistics; returns the statistics.

    ``refresh`` names this set of rows. A stopped refresh is finished by calling it again under the
    same name, before any other: the stored tables change only once their new partitions are staged
    whole, and are then overwritten from the stage. A finished one is not repeated. Without a name,
    each call is a refresh of its own.
    """
    refresh = refresh or uuid.uuid4().hex
    if refresh not in _steps(store, "folded"):
        if refresh not in _steps(store, "staged"):
            _stage(store, new_rows, games, price_is_numeric)
            _record(store, refresh, "staged")
        for table in ("section_price_partials", "section_prices"):
            _overwrite_partitions(store, table, store.read(f"staged_{table}"))
        _record(store, refresh, "folded")
    return store.read("section_prices").drop("query_date")


def incremental_price_curve_refresh(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stored statistics over the listing table, with newly landed listing responses folded in.

    The first run in a store builds the statistics; later ones read only responses, and fold each
    ingested batch once. Equals the statistics over the listing table and all ingested rows.
    """
    store = store or TableStore.for_new_run(spark)
    src = TableSource(spark, data_dir)
    games = src.games()
    if not _steps(store, "built"):
        build_section_tables(store, src.listings(), games)
        _record(store, "listings", "built")
    ingest_listing_rows(src.responses(), store)
    batches = {r[0] for r in store.read("listing_ids").select(BATCH_COLUMN).distinct().collect()}
    folded = _steps(store, "folded")
    for batch in sorted(b for b in batches if f"batch-{b}" not in folded):
        rows = store.read("listing_history").where(F.col(BATCH_COLUMN) == batch)
        fold_new_rows(store, rows, games, refresh=f"batch-{batch}")
    return store.read("section_prices").drop("query_date")
