"""Catalog search, cleaning and request-table jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators import catalog, requests
from ticketlens.sources.tables import TableSource, TableStore

DEFAULT_AS_OF = _dt.datetime(2026, 3, 15, 12, 0, 0)
REGULAR_SEASON_GENRE = 81200
LEAGUE_GENRE = 1150
PRESEASON_GENRE = 81201
DEFAULT_LEAGUE = "Pro Hoops League"
DEFAULT_TEAM = "Capital Comets"
DEFAULT_EXCLUDE = "preseason"
SAMPLE_LISTING_GAME = 6999000001
LISTING_FIELD_NAMES = ["price", "section", "row", "seats", "zone"]


def upcoming_games(spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Games starting at or after ``as_of``."""
    return catalog.upcoming_games(TableSource(spark, data_dir).games(), as_of)


def games_in_genre(spark: SparkSession, data_dir: str, genre_id: int = LEAGUE_GENRE) -> DataFrame:
    """Games anywhere under a genre."""
    return catalog.games_in_genre(TableSource(spark, data_dir).games(), genre_id)


def description_phrase(spark: SparkSession, data_dir: str, phrase: str = DEFAULT_TEAM) -> DataFrame:
    """Games whose description holds a phrase as whole words."""
    return catalog.description_phrase(TableSource(spark, data_dir).games(), phrase)


def description_exclude(spark: SparkSession, data_dir: str, term: str = DEFAULT_EXCLUDE) -> DataFrame:
    """Games whose description lacks a term."""
    return catalog.description_exclude(TableSource(spark, data_dir).games(), term)


def genre_lookup(spark: SparkSession, data_dir: str, genre_id: int = REGULAR_SEASON_GENRE) -> DataFrame:
    """One genre row."""
    return catalog.genre_lookup(TableSource(spark, data_dir).genres(), genre_id)


def games_by_parent_genre(spark: SparkSession, data_dir: str, genre_parent: int = PRESEASON_GENRE) -> DataFrame:
    """Games whose direct parent genre is given."""
    return catalog.games_by_parent_genre(TableSource(spark, data_dir).games(), genre_parent)


def filter_documents(
    spark: SparkSession, data_dir: str, kind: str = "listings", event_id: int = SAMPLE_LISTING_GAME
) -> DataFrame:
    """Landed responses of one kind for one game."""
    return catalog.filter_documents(TableSource(spark, data_dir).responses(), kind=kind, event_id=event_id)


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings reduced to price, section, row, seats and zone."""
    return catalog.project_fields(TableSource(spark, data_dir).listings(), LISTING_FIELD_NAMES)


def listings_for_games(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF, genre_id: int = REGULAR_SEASON_GENRE
) -> DataFrame:
    """Listing history of upcoming games under a genre."""
    src = TableSource(spark, data_dir)
    return catalog.listings_for_games(src.listings(), catalog.selected_upcoming_games(src.games(), as_of, genre_id))


def page_results(
    spark: SparkSession, data_dir: str, genre_id: int = LEAGUE_GENRE, start: int = 0, rows: int = 50
) -> DataFrame:
    """One page of games under a genre in date order."""
    return catalog.page_results(TableSource(spark, data_dir).games(), genre_id, start, rows)


def games_in_genre_named(spark: SparkSession, data_dir: str, name: str = DEFAULT_LEAGUE) -> DataFrame:
    """Games under any genre whose name holds a phrase."""
    src = TableSource(spark, data_dir)
    return catalog.games_in_genre_named(src.games(), src.genres(), name)


def catalog_search(
    spark: SparkSession,
    data_dir: str,
    league: str = DEFAULT_LEAGUE,
    team: str = DEFAULT_TEAM,
    exclude: str = DEFAULT_EXCLUDE,
    start: int = 0,
    rows: int = 50,
) -> DataFrame:
    """League games mentioning a team and not a term, one page."""
    src = TableSource(spark, data_dir)
    return catalog.catalog_search(src.games(), src.genres(), league, team, exclude, start, rows)


def genre_ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ancestor chains recomputed from parent pointers, compared with the stored lists."""
    return catalog.genre_ancestor_closure(TableSource(spark, data_dir).genres())


def game_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year/day label, day of year and compact game id per game."""
    return catalog.game_labels(TableSource(spark, data_dir).games())


def clean_games(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Distinct games with day of year and teams, written as the ``clean_games`` table."""
    store = store or TableStore.for_new_run(spark)
    return store.replace("clean_games", catalog.clean_games(TableSource(spark, data_dir).games()))


def clean_listings(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Listings with typed price, section number and category, written as ``clean_listings``."""
    store = store or TableStore.for_new_run(spark)
    return store.replace("clean_listings", catalog.clean_listings(TableSource(spark, data_dir).listings()))


def catalog_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog search request per genre."""
    return requests.catalog_requests(TableSource(spark, data_dir).genres())


def listing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing search request per stored game."""
    return requests.listing_requests(TableSource(spark, data_dir).games())


def news_requests(spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """News search request per team over the trailing window."""
    return requests.news_requests(TableSource(spark, data_dir).teams(), as_of, days)
