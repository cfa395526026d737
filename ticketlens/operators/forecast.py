"""Forecast of section prices from past ones, for every game, section and day, seen before or not.

The logarithm of a price is taken as a sum of effects: of the section number, the home team, the
game, the section in that team's arena, and the weeks left before the game. They are learned one
after the other, each from what the earlier ones leave unexplained. An effect that few past prices
support is drawn towards zero, and one without past prices is zero, so a new game or section falls
back on the levels that are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.sources.tables import TableStore

# Name and keys of each effect in the order of learning, and how many prices of no effect are added to it.
EFFECTS = [
    ("section", ["section_number"], 5),
    ("team", ["home_team"], 20),
    ("game", ["event_id"], 20),
    ("team_section", ["home_team", "section_number"], 20),
    ("weeks_out", ["weeks_out"], 50),
]
# Prices below this count as this much in a logarithm.
LEAST_PRICE = 1.0
MOST_WEEKS = 13


def _log_price() -> Column:
    return F.log(F.greatest("avg_price", F.lit(LEAST_PRICE)))


def _with_weeks(section_prices: DataFrame) -> DataFrame:
    """Whole weeks before the game, up to a quarter of a year; days after the game count as its week."""
    weeks = F.floor(F.greatest("days_out", F.lit(0)) / 7)
    return section_prices.withColumn("weeks_out", F.least(weeks, F.lit(MOST_WEEKS).cast("bigint")))


def _add_effect(rows: DataFrame, effect: DataFrame, keys: list[str], sign: int) -> DataFrame:
    """Add an effect, or take it off, in the column ``level``; rows without one keep theirs."""
    return rows.join(effect, keys, "left").withColumn("level", F.col("level") + sign * F.coalesce("effect", F.lit(0.0))).drop("effect")


def learn(past: DataFrame, store: TableStore) -> float | None:
    """Learn all effects from ``past`` section prices and store them as ``forecast_<name>``.

    Returns the mean log price, or None if nothing was priced. ``past`` has the columns of the
    section statistics and should be a stored table, as each effect reads it once.
    """
    priced = past.where(F.col("count") > 0)
    mean = priced.agg(F.sum(_log_price() * F.col("count")) / F.sum("count")).first()[0]
    left = _with_weeks(priced).withColumn("level", _log_price() - F.lit(mean))
    for name, keys, none in EFFECTS:
        weighted = F.sum(F.col("level") * F.col("count")) / (F.sum("count") + none)
        effect = store.replace(f"forecast_{name}", left.groupBy(*keys).agg(weighted.alias("effect")).where(" and ".join(f"{k} is not null" for k in keys)))
        left = _add_effect(left, effect, keys, -1)
    return mean


def predict(section_prices: DataFrame, mean: float | None, store: TableStore) -> DataFrame:
    """``section_prices`` with their ``predicted_price`` from the stored effects, in whole cents."""
    rows = _with_weeks(section_prices).withColumn("level", F.lit(mean).cast("double"))
    for name, keys, _ in EFFECTS:
        rows = _add_effect(rows, store.read(f"forecast_{name}"), keys, 1)
    return rows.withColumn("predicted_price", F.round(F.exp("level"), 2)).drop("level", "weeks_out")


def simple_forecast(section_prices: DataFrame, past: DataFrame) -> DataFrame:
    """``section_prices`` with ``simple_price``: the mean past price of their section number, or of all sections."""
    total, n = F.sum(F.col("avg_price") * F.col("count")), F.sum("count")
    priced = past.where(F.col("count") > 0)
    overall = priced.agg(total / n).first()[0]
    means = priced.groupBy("section_number").agg((total / n).alias("simple_price"))
    return section_prices.join(means, "section_number", "left").withColumn("simple_price", F.coalesce("simple_price", F.lit(overall).cast("double")))


def forecast_errors(forecast: DataFrame, past: DataFrame) -> DataFrame:
    """One row: count-weighted mean absolute error of the forecast and of the simple forecast, and what they were measured on."""

    def error(name: str) -> Column:
        return (F.sum(F.abs(F.col(name) - F.col("avg_price")) * F.col("count")) / F.sum("count")).alias(name.replace("_price", "_error"))

    return simple_forecast(forecast, past).agg(
        error("predicted_price"), error("simple_price"), F.count_distinct("event_id").alias("games"), F.coalesce(F.sum("count"), F.lit(0)).alias("observations")
    )
