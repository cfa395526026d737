"""Price analysis jobs over the stored listings and game catalog."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions import columns as C
from ticketlens.operators import catalog, forecast, prices, resale
from ticketlens.sources.tables import TableSource, TableStore


def price_curve(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Section price statistics per game, section number and days out, stored as ``section_prices``."""
    src = TableSource(spark, data_dir)
    store = store or TableStore.for_new_run(spark)
    return store.replace("section_prices", prices.price_curve(src.listings(), src.games()))


def section_prices(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Statistics from the stored cleaned listings: the listing table is cleaned and written
    first, then aggregated on its stored section number; equals ``price_curve``."""
    src = TableSource(spark, data_dir)
    store = store or TableStore.for_new_run(spark)
    cleaned = store.replace("clean_listings", catalog.clean_listings(src.listings()))
    return store.replace("section_prices", prices.stored_section_prices(cleaned, src.games()))


def category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics per game, rounded seating category and days out."""
    src = TableSource(spark, data_dir)
    return prices.category_prices(src.listings(), src.games(), mode="round")


def category_prices_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics per game, hundreds-digit seating level and days out."""
    src = TableSource(spark, data_dir)
    return prices.category_prices(src.listings(), src.games(), mode="floor")


def weighted_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-weighted average price per game and days out across all sections."""
    src = TableSource(spark, data_dir)
    return prices.weighted_price_rollup(prices.price_curve(src.listings(), src.games()))


def tier_prices(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Tier roll-ups per rule, game and days out; the section statistics and the tier
    table are both stored, and the roll-up reads the stored statistics."""
    src = TableSource(spark, data_dir)
    store = store or TableStore.for_new_run(spark)
    section_prices = store.replace("section_prices", prices.price_curve(src.listings(), src.games()))
    return store.replace("tier_prices", prices.tier_prices(section_prices, src.tier_rules()))


def tier_prices_by_insert(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Tier table built rule by rule: created from the first rule's roll-up, then one
    positional insert per further rule. Equals ``tier_prices`` as a bag."""
    src = TableSource(spark, data_dir)
    store = store or TableStore.for_new_run(spark)
    section_prices = store.replace("section_prices", prices.price_curve(src.listings(), src.games()))
    return prices.tier_prices_by_insert(spark, section_prices, src.tier_rules(), store, "tier_prices")


def tier_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which section price rows each tier rule selects."""
    src = TableSource(spark, data_dir)
    matched = prices.tier_rule_matches(prices.price_curve(src.listings(), src.games()), src.tier_rules())
    return matched.select("rule_id", "section_lmh", "event_id", "section_number", "days_out", "count")


def raw_section_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and count per game and raw section label, without the catalog."""
    return prices.raw_section_prices(TableSource(spark, data_dir).listings())


def listings_with_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing joined to its game with days and years to the game."""
    src = TableSource(spark, data_dir)
    return prices.listings_with_games(src.listings(), src.games())


def days_out_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing observations per days-out value."""
    src = TableSource(spark, data_dir)
    return prices.days_out_histogram(src.listings(), src.games())


def listings_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows per game with the game's catalog columns."""
    src = TableSource(spark, data_dir)
    return prices.listings_per_game(src.listings(), src.games())


def section_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price percentiles per game and days out."""
    src = TableSource(spark, data_dir)
    return prices.section_price_quantiles(src.listings(), src.games())


def price_days_out_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-game least-squares line of price against days out."""
    src = TableSource(spark, data_dir)
    return prices.price_days_out_trend(src.listings(), src.games())


def dated_section_price_table(
    spark: SparkSession,
    data_dir: str,
    run_date: _dt.date = _dt.date(2026, 3, 15),
    store: TableStore | None = None,
) -> DataFrame:
    """Store the section price statistics as ``section_prices_<yyyymmdd>``; an existing
    table of that name is an error and is left untouched."""
    src = TableSource(spark, data_dir)
    store = store or TableStore.for_new_run(spark)
    name = f"section_prices_{run_date:%Y%m%d}"
    return store.create(name, prices.price_curve(src.listings(), src.games()))


def section_supply_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings on offer per game, rounded seating category and days out."""
    src = TableSource(spark, data_dir)
    return prices.section_supply_curve(src.listings(), src.games())


def venue_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-weighted average price per venue and days out."""
    src = TableSource(spark, data_dir)
    return prices.venue_price_index(prices.price_curve(src.listings(), src.games()), src.games())


def price_alerts(spark: SparkSession, data_dir: str, min_drop: float = 0.2) -> DataFrame:
    """Game sections whose cheapest price fell by at least ``min_drop`` between consecutive snapshots."""
    return prices.price_alerts(TableSource(spark, data_dir).listings(), min_drop)


def derive_tier_rules(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Seating tiers of all teams from their prices, stored as ``derived_tier_rules``, which ``tier_prices`` can read."""
    src = TableSource(spark, data_dir)
    store = store or TableStore.for_new_run(spark)
    return store.replace("derived_tier_rules", prices.derive_tier_rules(prices.price_curve(src.listings(), src.games()), src.teams()))


def price_forecast(spark: SparkSession, data_dir: str, as_of: _dt.datetime = _dt.datetime(2026, 3, 15, 12), store: TableStore | None = None) -> DataFrame:
    """Forecast of the section prices from ``as_of`` on, learned from those before it, beside what was asked.

    Stores the forecast as ``price_forecast`` and its error, beside that of a simple forecast, as ``forecast_errors``.
    """
    src = TableSource(spark, data_dir)
    store = store or TableStore.for_new_run(spark)
    is_past = F.col("query_time") < C.wall_clock(as_of)
    past = store.replace("past_section_prices", prices.price_curve(src.listings().where(is_past), src.games()))
    later = prices.price_curve(src.listings().where(~is_past), src.games()).where("count > 0")
    made = store.replace("price_forecast", forecast.predict(later, forecast.learn(past, store), store))
    store.replace("forecast_errors", forecast.forecast_errors(made, past))
    return made.select("event_id", "section_number", "days_out", "count", "avg_price", "predicted_price")


def estimated_seat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats offered and probably sold per game and days before it."""
    src = TableSource(spark, data_dir)
    return resale.estimated_seat_sales(src.listings(), src.games())


def visiting_team_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much dearer each visiting team makes a game than comparable visitors."""
    src = TableSource(spark, data_dir)
    return resale.visiting_team_price_effect(prices.weighted_price_rollup(prices.price_curve(src.listings(), src.games())), src.teams())
