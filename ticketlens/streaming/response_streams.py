"""Streams over landed responses: listing snapshots, news hit counts and catalog merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.plans.ingest_jobs import catalog_writer, current_games
from ticketlens.sources import responses as R
from ticketlens.sources.tables import TableSource, TableStore
from ticketlens.streaming import landing


def _parse_listings(batch: DataFrame) -> DataFrame:
    return R.parsed_responses(batch, "listings")


def _listing_outputs(parsed: DataFrame) -> dict[str, DataFrame]:
    return {"listing_history": R.listing_rows(parsed), "listing_rejects": R.listing_rejects(parsed)}


def _news_outputs(pages: DataFrame) -> dict[str, DataFrame]:
    return {"article_counts": R.article_count_rows(pages), "news_rejects": R.news_rejects(pages)}


def run_listing_stream(spark: SparkSession, source_dir: str, store: TableStore, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest landed listing responses into an append-only history, each response id once."""
    stream = landing.response_stream(spark, source_dir, max_files_per_trigger).where(
        F.col("kind") == "listings"
    )
    writer = landing.exactly_once_writer(store, _parse_listings, _listing_outputs, "listing_ids")
    landing.run_available(stream, writer, store.path("_checkpoints/listing_stream"))
    return landing.read_log_or_empty(store, "listing_history", lambda none: R.listing_rows(_parse_listings(none)))


def run_news_stream(spark: SparkSession, source_dir: str, store: TableStore, max_files_per_trigger: int | None = None) -> DataFrame:
    """Record news hit counts as pages land, each response id once."""
    stream = landing.response_stream(spark, source_dir, max_files_per_trigger).where(
        F.col("kind") == "news"
    )
    writer = landing.exactly_once_writer(store, R.news_pages, _news_outputs, "news_ids")
    landing.run_available(stream, writer, store.path("_checkpoints/news_stream"))
    return landing.read_log_or_empty(store, "article_counts", lambda none: R.article_count_rows(R.news_pages(none)))


def run_catalog_stream(spark: SparkSession, source_dir: str, store: TableStore, initial_games: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the game table current as catalog pages land; returns the latest version."""
    stream = landing.response_stream(spark, source_dir, max_files_per_trigger).where(
        F.col("kind") == "games"
    )
    landing.run_available(stream, catalog_writer(store, initial_games), store.path("_checkpoints/catalog_stream"))
    return current_games(store, initial_games)


def listing_snapshot_stream(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The landed responses of ``data_dir`` ingested as a stream into the listing history."""
    store = store or TableStore.for_new_run(spark)
    history = run_listing_stream(spark, landing.table_glob(data_dir, "responses"), store)
    return history.drop(landing.BATCH_COLUMN)


def news_count_stream(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The landed news pages of ``data_dir`` recorded as a stream of hit counts."""
    store = store or TableStore.for_new_run(spark)
    counts = run_news_stream(spark, landing.table_glob(data_dir, "responses"), store)
    return counts.drop(landing.BATCH_COLUMN)


def catalog_refresh_stream(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The landed catalog pages of ``data_dir`` merged into the game table as a stream."""
    store = store or TableStore.for_new_run(spark)
    src = TableSource(spark, data_dir)
    games = run_catalog_stream(
        spark, landing.table_glob(data_dir, "responses"), store, src.games().dropDuplicates(["event_id"])
    )
    return games.select("event_id", "game_index", "event_date", "description", "venue_name", "genre_parent",
                        "ancestor_genre_ids", "updated_at")
