"""Explicit schemas of the stored tables; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

GAMES = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("game_index", T.LongType()),
    T.StructField("event_date", T.TimestampNTZType()),
    T.StructField("description", T.StringType()),
    T.StructField("venue_name", T.StringType()),
    T.StructField("genre_parent", T.LongType()),
    T.StructField("ancestor_genre_ids", T.ArrayType(T.LongType())),
])

LISTINGS = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("price", T.StringType()),
    T.StructField("query_time", T.TimestampNTZType()),
    T.StructField("row", T.StringType()),
    T.StructField("seats", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("zone", T.StringType()),
])

RESPONSES = T.StructType([
    T.StructField("response_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("genre_id", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("headline", T.StringType()),
    T.StructField("text", T.StringType()),
])

TEAMS = T.StructType([
    T.StructField("team", T.StringType()),
    T.StructField("league_genre_id", T.LongType()),
    T.StructField("home_venue", T.StringType()),
])

GENRES = T.StructType([
    T.StructField("genre_id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("leaf", T.BooleanType()),
    T.StructField("genre_parent", T.LongType()),
    T.StructField("ancestor_genre_ids", T.ArrayType(T.LongType())),
])

TIER_RULES = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("section_lo", T.LongType()),
    T.StructField("section_hi", T.LongType()),
    T.StructField("sections", T.ArrayType(T.LongType())),
    T.StructField("section_lmh", T.StringType()),
])

BY_NAME = {
    "games": GAMES,
    "listings": LISTINGS,
    "responses": RESPONSES,
    "articles": ARTICLES,
    "teams": TEAMS,
    "genres": GENRES,
    "tier_rules": TIER_RULES,
}

# Typed listing rows produced by the response ingest (price already numeric).
INGESTED_LISTINGS = T.StructType([
    T.StructField("response_id", T.StringType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("query_time", T.TimestampNTZType()),
    T.StructField("row_index", T.LongType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("section", T.StringType()),
    T.StructField("seats", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("row", T.StringType()),
])
