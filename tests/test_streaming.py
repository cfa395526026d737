"""Streams equal their batch counterparts across stops, restarts and duplicate landings."""

import os
from pyspark.sql import functions as F

from tests.conftest import data_dir
from ticketlens.plans import news_jobs, price_jobs
from ticketlens.sources.tables import TableSource, TableStore
from ticketlens.streaming import price_stream, response_streams


def _land(df, folder, pieces, name):
    """Write ``df`` as ``pieces`` files into a landing folder, in a scrambled order."""
    chunk = df.withColumn("_piece", F.abs(F.hash("response_id" if "response_id" in df.columns else "row_index",
                                                  "event_id")) % pieces)
    for i in range(pieces):
        chunk.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}-{i}")
        )


def _bag(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_news_stream_equals_batch(spark, scratch_dir):
    responses = TableSource(spark, data_dir("sf0.01")).responses()
    landing = os.path.join(scratch_dir, "landing")
    _land(responses, landing, 4, "part")
    responses.write.parquet(os.path.join(landing, "dup"))
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    got = response_streams.run_news_stream(spark, landing, store, max_files_per_trigger=2)
    expected = news_jobs.record_article_counts(spark, data_dir("sf0.01"),
                                               store=TableStore(spark, os.path.join(scratch_dir, "batch")))
    cols = ["response_id", "team", "count", "begin_time", "end_time"]
    assert _bag(got, cols) == _bag(expected, cols)


def test_price_stream_with_late_rows_equals_batch(spark, scratch_dir):
    folder = data_dir("sf0.001")
    listings = TableSource(spark, folder).listings()
    landing = os.path.join(scratch_dir, "landing")
    # Newest snapshots land first, the oldest last (late data).
    newest_first = listings.withColumn("_late", F.col("query_time") < F.lit("2026-01-01").cast("timestamp_ntz"))
    newest_first.where(~F.col("_late")).drop("_late").write.parquet(os.path.join(landing, "a-new"))
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    games = TableSource(spark, folder).games()
    price_stream.run_price_stream(spark, landing, games, store, max_files_per_trigger=1)
    newest_first.where(F.col("_late")).drop("_late").write.parquet(os.path.join(landing, "b-old"))
    got = price_stream.run_price_stream(spark, landing, games, store, max_files_per_trigger=1)
    expected = price_jobs.price_curve(spark, folder, store=TableStore(spark, os.path.join(scratch_dir, "batch")))
    assert _bag(got, expected.columns) == _bag(expected, expected.columns)
