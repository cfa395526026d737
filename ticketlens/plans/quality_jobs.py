"""Validation reports and listing-history views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators import prices, quality
from ticketlens.sources import schemas
from ticketlens.sources.tables import TableSource, TableStore


def unparsed_section_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows whose section text yields no section number, and all rows."""
    return quality.unparsed_section_count(TableSource(spark, data_dir).listings())


def duplicate_game_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game ids stored more than once, with how many distinct full rows they hold."""
    return quality.duplicate_game_keys(TableSource(spark, data_dir).games())


def orphan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing history of game ids missing from the game table (it drops out of every join)."""
    src = TableSource(spark, data_dir)
    return quality.orphan_listings(src.listings(), src.games())


def games_without_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog games that have no listing rows at all."""
    src = TableSource(spark, data_dir)
    return quality.games_without_listings(src.games(), src.listings())


def dedupe_listing_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Listing history without exact repeated rows, stored as the new ``listings`` history."""
    store = store or TableStore.for_new_run(spark)
    return store.replace("listings", quality.dedupe_rows(TableSource(spark, data_dir).listings()))


def listings_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply per game snapshot: listing rows, priced rows and the price range."""
    return quality.listings_per_snapshot(TableSource(spark, data_dir).listings())


def listing_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing followed across snapshots: first and last sighting and prices."""
    return quality.listing_lifespans(TableSource(spark, data_dir).listings())


def approx_listing_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an estimate of distinct listings per game over its whole history."""
    return quality.approx_listing_identities(TableSource(spark, data_dir).listings())


def listing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of listing data-quality counts, including exact repeated rows."""
    return quality.listing_quality_report(TableSource(spark, data_dir).listings())


def game_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of catalog checks: repeated keys, missing fields, unparsable descriptions."""
    return quality.game_quality_report(TableSource(spark, data_dir).games())


def section_parse_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct section text with its parsed number, category and row count."""
    return quality.section_parse_review(TableSource(spark, data_dir).listings())


def daily_snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot coverage per day: games, snapshots, listing rows and priced rows."""
    return quality.daily_snapshot_summary(TableSource(spark, data_dir).listings())


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count of every input table."""
    src = TableSource(spark, data_dir)
    return quality.table_row_counts({name: src.table(name) for name in schemas.BY_NAME})


def price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis deliverable per game label, days out and section number."""
    src = TableSource(spark, data_dir)
    return prices.price_report(prices.price_curve(src.listings(), src.games()), src.games(), "section_number")


def price_report_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deliverable per rounded seating level instead of section number."""
    src = TableSource(spark, data_dir)
    return prices.price_report(prices.category_prices(src.listings(), src.games()), src.games(), "section_category")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` joined listing rows in a total order."""
    src = TableSource(spark, data_dir)
    return prices.preview_rows(prices.listings_with_games(src.listings(), src.games()), n)


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of each listing's cheapest asking price between consecutive priced snapshots."""
    return quality.listing_price_changes(TableSource(spark, data_dir).listings())
