"""Section price statistics kept current while listing rows arrive as a stream.

A stateful streaming aggregation holds, per (game, section number, snapshot
date), the exact partial statistics of every row seen so far; no watermark
evicts a group, so a row that arrives late (after newer snapshots, or long after
its game) still lands in its group, and the checkpointed state makes restarts
count every row once. Each micro-batch emits only the groups it changed
(update mode) into a per-batch log; the statistics table is the latest log row
per group, finished and joined to the static game table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import prices
from ticketlens.sources import schemas
from ticketlens.sources.tables import TableSource, TableStore
from ticketlens.streaming import landing

KEYS = ["event_id", "section_number", "query_date"]


def listing_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing rows as a stream of Parquet files anywhere under ``source_dir``."""
    reader = spark.readStream.schema(schemas.LISTINGS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def latest_partials(store: TableStore, log_table: str) -> DataFrame:
    """The most recent emitted partial row of every group."""
    log = landing.read_log(store, log_table)
    values = [c for c in log.columns if c not in KEYS and c != landing.BATCH_COLUMN]
    latest = log.groupBy(*KEYS).agg(F.max_by(F.struct(*values), F.col(landing.BATCH_COLUMN)).alias("_last"))
    return latest.select(*KEYS, *[F.col(f"_last.{c}").alias(c) for c in values])


def run_price_stream(spark: SparkSession, source_dir: str, games: DataFrame, store: TableStore, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available listing rows, then store and return the statistics table."""
    rows = listing_stream(spark, source_dir, max_files_per_trigger)
    partials = prices.partial_statistics(rows)
    log_table = "section_partials_log"

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(landing.batch_path(store, log_table, batch_id))

    query = (
        partials.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", store.path("_checkpoints/price_stream"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if store.exists(log_table):
        latest = latest_partials(store, log_table)
    else:
        latest = prices.partial_statistics(spark.createDataFrame([], schemas.LISTINGS))
    stats = prices.statistics_from_partials(latest, games)
    return store.replace("section_prices", stats)


def streaming_price_curve(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The listing table of ``data_dir`` read as a stream into the section statistics table."""
    store = store or TableStore.for_new_run(spark)
    games = TableSource(spark, data_dir).games()
    return run_price_stream(spark, landing.table_glob(data_dir, "listings"), games, store)
