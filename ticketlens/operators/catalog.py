"""Catalog search over the stored games and genre tree.

Each search in the catalog service (field equalities, date ranges, genre
membership, phrase and exclusion terms, field lists, paging) is a filter or
projection on the game table here, so Catalyst pushes it to the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import columns as C
from ticketlens.operators.joins import BROADCAST_SHORT_ROWS, spread_join
from ticketlens.operators.prices import distinct_games
from ticketlens.sources.tables import TableStore

GAME_SUMMARY = ["event_id", "event_date", "description"]


def _ts(value: _dt.datetime | str) -> Column:
    return C.wall_clock(value)


def upcoming_games(games: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Games starting at or after ``as_of`` (wall clock), no upper bound."""
    return distinct_games(games.where(F.col("event_date") >= _ts(as_of))).select(*GAME_SUMMARY)


def in_genre(genre_id: int) -> Column:
    """The game's stored ancestor genre list holds ``genre_id``; a NULL list holds nothing."""
    return F.coalesce(F.array_contains("ancestor_genre_ids", F.lit(genre_id).cast("bigint")), F.lit(False))


def games_in_genre(games: DataFrame, genre_id: int) -> DataFrame:
    """Games anywhere under a genre, through their stored ancestor ids."""
    return distinct_games(games.where(in_genre(genre_id))).select(*GAME_SUMMARY, "genre_parent")


def description_phrase(games: DataFrame, phrase: str) -> DataFrame:
    """Games whose description holds ``phrase`` as whole words, any case."""
    hit = F.coalesce(C.contains_phrase("description", phrase), F.lit(False))
    return distinct_games(games.where(hit)).select(*GAME_SUMMARY)


def description_exclude(games: DataFrame, term: str) -> DataFrame:
    """Games whose description lacks ``term`` (whole words, any case); NULL descriptions pass."""
    hit = F.coalesce(C.contains_phrase("description", term), F.lit(False))
    return distinct_games(games.where(~hit)).select(*GAME_SUMMARY)


def genre_lookup(genres: DataFrame, genre_id: int) -> DataFrame:
    """The one genre row with that id (none when absent)."""
    return genres.where(F.col("genre_id") == F.lit(genre_id).cast("bigint"))


def games_by_parent_genre(games: DataFrame, genre_parent: int) -> DataFrame:
    """Games whose direct parent genre is ``genre_parent``."""
    return distinct_games(games.where(F.col("genre_parent") == F.lit(genre_parent).cast("bigint"))).select(
        *GAME_SUMMARY, "genre_parent"
    )


def filter_documents(responses: DataFrame, **equalities) -> DataFrame:
    """Landed responses matching an AND of exact field equalities (NULL never equals)."""
    cond = F.lit(True)
    for field, value in equalities.items():
        cond = cond & (F.col(field) == F.lit(value))
    return responses.where(cond).select("response_id", "fetched_at").dropDuplicates(["response_id"])


def project_fields(df: DataFrame, fields: list[str]) -> DataFrame:
    """Keep only the named fields, in the given order."""
    return df.select(*fields)


def listings_for_games(listings: DataFrame, selected_games: DataFrame) -> DataFrame:
    """Listing rows of the selected games only, each as often as it is stored.

    A left semi join: repeated game rows add no copies, the game side is reduced
    to its keys, and a hot game's rows are spread over several tasks.
    """
    keys = selected_games.select("event_id").distinct()
    return spread_join(listings, keys, ["event_id"], "left_semi", broadcast_rows=BROADCAST_SHORT_ROWS).select(*listings.columns)


def selected_upcoming_games(games: DataFrame, as_of: _dt.datetime | str, genre_id: int) -> DataFrame:
    """Games at or after ``as_of`` under ``genre_id``."""
    return games.where((F.col("event_date") >= _ts(as_of)) & in_genre(genre_id))


def page(candidates: DataFrame, order: list[str], start: int, rows: int) -> DataFrame:
    """Positions ``start`` .. ``start + rows - 1`` (zero-based) of ``candidates`` in ``order``.

    The ordered top ``start + rows`` rows are taken first (a bounded top-k per task,
    merged once), so numbering runs on at most one page worth of rows.
    """
    if rows <= 0:
        return candidates.limit(0).withColumn("position", F.lit(None).cast("bigint"))
    top = candidates.orderBy(*order).limit(start + rows)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint") - 1)
    return numbered.where(F.col("position") >= start)


def page_results(games: DataFrame, genre_id: int, start: int, rows: int) -> DataFrame:
    """One page of games under a genre in date order (event_date, then event_id)."""
    candidates = games_in_genre(games, genre_id)
    return page(candidates, ["event_date", "event_id"], start, rows).select(
        "position", "event_id", "event_date", "description"
    )


def in_genre_named(genres: DataFrame, name: str) -> Column:
    """The game's stored ancestor list holds a genre whose description has ``name`` as whole words, any case.

    The genre tree is a small table of its own, so its few matching ids become part of the filter.
    """
    named = genres.where(F.coalesce(C.contains_phrase("description", name), F.lit(False)))
    ids = [F.lit(r["genre_id"]).cast("bigint") for r in named.select("genre_id").collect()]
    return F.coalesce(F.arrays_overlap("ancestor_genre_ids", F.array(*ids).cast("array<bigint>")), F.lit(False))


def games_in_genre_named(games: DataFrame, genres: DataFrame, name: str) -> DataFrame:
    """Games under any genre whose name holds ``name``."""
    return distinct_games(games.where(in_genre_named(genres, name))).select(*GAME_SUMMARY, "genre_parent")


def catalog_search(
    games: DataFrame,
    genres: DataFrame,
    league: str,
    team: str,
    exclude: str,
    start: int,
    rows: int,
) -> DataFrame:
    """Games of a league mentioning ``team`` and not ``exclude``, one page in date order."""
    mentions = F.coalesce(C.contains_phrase("description", team), F.lit(False))
    excluded = F.coalesce(C.contains_phrase("description", exclude), F.lit(False))
    candidates = distinct_games(games.where(in_genre_named(genres, league) & mentions & ~excluded))
    return page(candidates, ["event_date", "event_id"], start, rows).select(
        "position", "event_id", "description", "event_date", "venue_name"
    )


def genre_ancestor_closure(genres: DataFrame) -> DataFrame:
    """Recompute each genre's ancestor chain from parent pointers and compare with the stored list.

    Iterative pointer chasing: each round joins the chains to the genre table once, appends the
    parent and stops a chain at a root, at a parent missing from the table (listed, then stopped)
    or before a repeated id. The number of rounds is the depth of the tree. Each round's chains are
    stored and read back, so the plan does not grow with the depth.
    """
    store = TableStore.for_new_run(genres.sparkSession)
    parents = genres.select(F.col("genre_id").alias("_node"), F.col("genre_parent").alias("_next_parent"))
    state = genres.select("genre_id", F.array().cast("array<bigint>").alias("ancestors"), F.col("genre_parent").alias("_next"))
    rounds = 0
    while not state.where(F.col("_next").isNotNull()).isEmpty():
        step = state.join(parents, F.col("_next") == F.col("_node"), "left")
        stopped = F.col("_next").isNull() | (F.col("_next") == F.col("genre_id")) | F.array_contains("ancestors", F.col("_next"))
        advanced = step.select(
            "genre_id",
            F.when(stopped, F.col("ancestors")).otherwise(F.concat("ancestors", F.array("_next"))).alias("ancestors"),
            F.when(~stopped, F.col("_next_parent")).alias("_next"),
        )
        state = store.create(f"ancestors_{rounds}", advanced)
        rounds += 1
    result = state.join(genres.select("genre_id", "ancestor_genre_ids"), "genre_id")
    return result.select(
        "genre_id",
        "ancestors",
        F.size("ancestors").cast("int").alias("depth"),
        F.coalesce(F.col("ancestors") == F.col("ancestor_genre_ids"), F.lit(False)).alias("matches_stored"),
    )


def game_labels(games: DataFrame) -> DataFrame:
    """Year/day label, three-digit day of year and compact game id per game."""
    return distinct_games(games).select(
        "event_id",
        C.year_day_label("event_date").alias("year_day_label"),
        C.julian_day("event_date").alias("julian_day"),
        C.game_id("event_date", "description").alias("game_id"),
    )


def clean_games(games: DataFrame) -> DataFrame:
    """Distinct games with day of year and the away and home team parsed from the description."""
    return distinct_games(games).select(
        *games.columns,
        C.julian_day("event_date").alias("julian_day"),
        C.away_team("description").alias("away_team"),
        C.home_team("description").alias("home_team"),
    )


def clean_listings(listings: DataFrame) -> DataFrame:
    """Listings with a numeric price, the parsed section number and the seating category."""
    number = C.section_number("section")
    return listings.select(
        "row_index", "event_id", C.parse_price("price").alias("price"), "query_time", "row", "seats",
        "section", "zone",
        number.alias("section_number"),
        C.section_category(number).alias("section_category"),
    )


def game_schedule_history(readings: DataFrame) -> DataFrame:
    """Every version of a game that catalog fetches have shown, with the time for which it held.

    ``readings`` are game documents with ``event_id``, ``fetched_at``, ``response_id`` and
    ``doc_position``. Of several documents about a game in fetches of the same time, the one with the greatest
    response_id, then position, counts. Equal readings in a row form one version; a return to earlier
    values starts a new one. Documents without an event_id are left out.
    """
    values = ["event_date", "description", "ancestor_genre_ids"]
    one = readings.where("event_id is not null").groupBy("event_id", "fetched_at").agg(
        F.max_by(F.struct(*values), F.struct("response_id", "doc_position")).alias("v")
    ).select("event_id", "fetched_at", "v.*")
    in_time = Window.partitionBy("event_id").orderBy("fetched_at")
    same = F.row_number().over(in_time) > 1
    for name in values:
        same = same & F.col(name).eqNullSafe(F.lag(name).over(in_time))
    numbered = one.withColumn("starts", (~same).cast("bigint")).withColumn("version", F.sum("starts").over(in_time))
    versions = numbered.groupBy("event_id", "version").agg(
        *[F.first(name).alias(name) for name in values], F.min("fetched_at").alias("valid_from"), F.count("*").alias("readings")
    )
    in_order = Window.partitionBy("event_id").orderBy("version")
    return versions.select(
        "event_id", "version", *values, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "readings",
        F.datediff(F.to_date("event_date"), F.to_date(F.lag("event_date").over(in_order))).cast("bigint").alias("days_moved"),
    )
