"""Restartable, exactly-once ingestion of landed responses with ``foreachBatch``.

Every micro-batch writes its outputs into its own ``batch=<id>`` folder with
overwrite, so a batch that is replayed after a failure replaces its own partial
output instead of adding to it. A response id already ingested by an earlier
batch is skipped (anti-join against the ids of batches before this one), so a
response that lands twice, in the same or a later batch, is ingested once.
Progress lives in the query's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.sources import schemas
from ticketlens.sources.tables import TableStore

BATCH_COLUMN = "batch"


def batch_path(store: TableStore, table: str, batch_id: int) -> str:
    """Folder of one micro-batch's output of a per-batch log table."""
    return f"{store.path(table)}/{BATCH_COLUMN}={batch_id}"


def read_log_or_empty(store: TableStore, table: str, rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All batches of a log table; before the first batch, what ``rows`` makes of no responses."""
    log = read_log(store, table)
    if log is None:
        log = rows(store.spark.createDataFrame([], schemas.RESPONSES)).withColumn(BATCH_COLUMN, F.lit(0))
    return log


def read_log(store: TableStore, table: str) -> DataFrame | None:
    """All batches of a per-batch log table (the batch id comes back as a column)."""
    if not store.exists(table):
        return None
    return store.spark.read.parquet(store.path(table))


def next_batch(store: TableStore, ids_table: str) -> int:
    """Number of the first batch whose ids are not stored yet; a stopped run's number is used again."""
    log = read_log(store, ids_table)
    last = None if log is None else log.agg(F.max(BATCH_COLUMN)).first()[0]
    return 0 if last is None else last + 1


def earlier_ids(store: TableStore, ids_table: str, batch_id: int, fetch_dates: list) -> DataFrame | None:
    """Response ids ingested by earlier batches on the given fetch dates.

    Ids are stored per batch, sorted by fetch date; a re-landed response is an exact
    copy with the same fetch time, so a lookup by the batch's own dates skips the
    row groups of all other dates.
    """
    log = read_log(store, ids_table)
    if log is None or not fetch_dates:
        return None
    return log.where((F.col(BATCH_COLUMN) < batch_id) & F.col("fetch_date").isin(fetch_dates)).select("response_id")


def table_glob(data_dir: str, name: str) -> str:
    """A pattern that only the table's own path matches, be it a single file or a folder of part files.

    Streams read folders or patterns, not plain file paths.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def response_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses as a stream of Parquet files anywhere under ``source_dir``."""
    reader = spark.readStream.schema(schemas.RESPONSES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def exactly_once_writer(
    store: TableStore,
    prepare: Callable[[DataFrame], DataFrame],
    outputs: Callable[[DataFrame], dict[str, DataFrame]],
    ids_table: str,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: skip known response ids, ``prepare`` the rest once
    (kept in memory and on disk for the several outputs), then write each output and
    the batch's ids into that batch's folders."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("fetch_date", F.to_date("fetched_at"))
        dates = [r["fetch_date"] for r in dated.select("fetch_date").distinct().collect()]
        seen = earlier_ids(store, ids_table, batch_id, dates)
        fresh = batch if seen is None else batch.join(seen, "response_id", "left_anti")
        prepared = prepare(fresh).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for table, df in outputs(prepared).items():
                df.write.mode("overwrite").parquet(batch_path(store, table, batch_id))
            ids = fresh.select("response_id", F.to_date("fetched_at").alias("fetch_date")).distinct()
            # Sorted by date: later lookups by date skip row groups by their min/max statistics.
            ids.orderBy("fetch_date", "response_id").write.mode("overwrite").parquet(
                batch_path(store, ids_table, batch_id)
            )
        finally:
            prepared.unpersist()

    return write_batch


def run_available(stream: DataFrame, write_batch, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    writer = stream.writeStream
    if name:
        writer = writer.queryName(name)
    query = (
        writer.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
