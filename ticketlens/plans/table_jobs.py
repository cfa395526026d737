"""Storage jobs: append, replace, range-split scan, CSV export and clustered layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators.partitions import task_count
from ticketlens.operators.prices import distinct_games
from ticketlens.sources import io
from ticketlens.sources.tables import TableSource, TableStore


def table_append(spark: SparkSession, data_dir: str, target: str = "listing_archive",
                 store: TableStore | None = None) -> DataFrame:
    """Append every listing row to ``target`` (created on first use); earlier rows stay as they are."""
    store = store or TableStore.for_new_run(spark)
    return store.append(target, TableSource(spark, data_dir).listings())


def table_replace(spark: SparkSession, data_dir: str, target: str = "game_catalog",
                  store: TableStore | None = None) -> DataFrame:
    """Overwrite ``target`` (schema included) with the distinct game catalog."""
    store = store or TableStore.for_new_run(spark)
    return store.replace(target, distinct_games(TableSource(spark, data_dir).games()))


def table_scan(spark: SparkSession, data_dir: str, num_partitions: int | None = None,
               lower: int | None = None, upper: int | None = None) -> DataFrame:
    """Read the whole listing table split into ranges of event_id.

    Without bounds, one scan deals the rows out by ranges of similar size, by default as many as the
    table's size needs, and a game with many listings is split further by snapshot. With both bounds, for a table whose files are clustered
    by event_id, each range is a scan of its own; rows outside the bounds are still read."""
    src = TableSource(spark, data_dir)
    if lower is None or upper is None:
        return src.listings().repartitionByRange(num_partitions or task_count(src.listings()), "event_id", "query_time", "row_index")
    return io.range_split_scan(src.listings, "event_id", lower, upper, num_partitions or 8)


def export_games_csv(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The distinct game catalog as one CSV file (header, zero-based row number, date order);
    returns the file read back."""
    store = store or TableStore.for_new_run(spark)
    games = distinct_games(TableSource(spark, data_dir).games())
    order = [F.col("event_date").asc_nulls_first(), F.col("event_id").asc_nulls_first()]
    rows = io.numbered(games.select("event_id", "event_date", "description"), order, store.path("games_in_order")).select(
        "index", "event_id", F.date_format("event_date", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("event_date"), "description"
    )
    folder = store.path("games_csv")
    # Sorted by many tasks first; only the one file is written by a single task.
    in_order = rows.orderBy("index").persist()
    try:
        in_order.count()
        io.write_single_csv(in_order, folder)
    finally:
        in_order.unpersist()
    return io.read_csv(spark, folder, "index BIGINT, event_id BIGINT, event_date STRING, description STRING")


def partitioned_listings_layout(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                                num_partitions: int | None = None) -> DataFrame:
    """Listing history rewritten with one folder per snapshot date and files sorted by event_id."""
    store = store or TableStore.for_new_run(spark)
    listings = TableSource(spark, data_dir).listings().withColumn("snapshot_date", F.to_date("query_time"))
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = io.clustered_by_date(listings, "snapshot_date", "event_id", n)
    return store.replace("listings_by_date", laid_out, partition_by=["snapshot_date"])
