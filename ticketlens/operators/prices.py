"""Asking-price statistics per game, seating section and days before the game.

Shape of every statistics job: listings are typed and reduced *before* they meet
the game table. The first aggregation groups by (event_id, section key, snapshot
date); for one game the snapshot date maps one-to-one onto days before the game,
so after the join no second aggregation is needed. The partial aggregate runs
map-side, which also absorbs a hot game holding a large share of all rows: only
one row per group and task crosses the shuffle.

Means and deviations are computed exactly from integer cents (count, sum, sum of
squares) and rounded half up to whole cents, so results do not depend on the
order in which partial sums are combined.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import columns as C
from ticketlens.operators.joins import BROADCAST_SHORT_ROWS, spread_join
from ticketlens.operators.partitions import dealt_by, task_count

STAT_COLUMNS = ["avg_price", "price_stdev", "min_price", "max_price"]


def distinct_games(games: DataFrame) -> DataFrame:
    """One row per event_id; repeated game rows are exact copies of each other."""
    return games.dropDuplicates(["event_id"])


def game_teams(games: DataFrame) -> DataFrame:
    """event_id, event_date and the away and home team parsed from the description."""
    return distinct_games(games).select(
        "event_id",
        "event_date",
        C.away_team("description").alias("away_team"),
        C.home_team("description").alias("home_team"),
    )


def _sum_stats(price: Column) -> list[Column]:
    """Combinable partial statistics of a DECIMAL(12,2) price column."""
    cents = C.price_cents(price)
    return [
        F.count(price).alias("n"),
        F.sum(cents).alias("s"),
        F.sum(cents * cents).alias("q"),
        F.min(price).alias("lo"),
        F.max(price).alias("hi"),
    ]


def finish_stats(df: DataFrame) -> DataFrame:
    """Turn partial columns (n, s, q, lo, hi) into rounded statistics; n = 0 gives NULLs.

    Mean in cents: (2|s| + n) div 2n with the sign of s (half away from zero).
    Population deviation in cents: sqrt(n*q - s^2) / n rounded half up. A double
    square root gives a candidate r, then the exact integer test
    (2r-1)^2 n^2 <= 4D < (2r+1)^2 n^2 moves it by one where it is off. The steps
    are separate columns so each intermediate is computed once per row.
    """
    n, s, q = F.col("n"), F.col("s"), F.col("q")
    nd = F.col("_nd")
    d = F.col("_d")
    r0 = F.col("_r0")
    # Many groups hold one price, which is their mean; the wide decimals below are slow.
    several = n > 1
    zero = F.lit(0).cast("decimal(38,0)")
    n2 = (nd * nd).cast("decimal(38,0)")
    four_d = (d * 4).cast("decimal(38,0)")
    too_high = (r0 > 0) & ((((r0 * 2 - 1) * (r0 * 2 - 1)).cast("decimal(38,0)") * n2) > four_d)
    too_low = several & ((((r0 * 2 + 1) * (r0 * 2 + 1)).cast("decimal(38,0)") * n2) <= four_d)
    has = n > 0
    # Half away from zero: (2|s| + n) div 2n, an exact integral division, with the sign of s.
    mean_magnitude = F.when(n == 1, F.abs(s).cast("bigint")).when(has, F.expr("CAST(2 * abs(s) + _nd AS DECIMAL(38,0)) div CAST(2 * _nd AS DECIMAL(38,0))"))
    mean_cents = F.when(s < 0, -F.col("_mean")).otherwise(F.col("_mean"))
    return (
        df.withColumn("_nd", n.cast("decimal(20,0)"))
        .withColumn("_mean", mean_magnitude)
        .withColumn("_d", F.when(several, F.greatest((nd * q - s * s).cast("decimal(38,0)"), zero)).otherwise(zero))
        .withColumn("_r0", F.when(has, F.floor(F.sqrt(d.cast("double")) / n.cast("double") + F.lit(0.5))
                                  .cast("decimal(20,0)")))
        .withColumn("_sd", F.when(too_high, r0 - 1).when(too_low, r0 + 1).otherwise(r0))
        .withColumn("avg_price", F.when(has, mean_cents.cast("double") / F.lit(100.0)))
        .withColumn("price_stdev", F.when(has, F.col("_sd").cast("double") / F.lit(100.0)))
        .withColumn("min_price", F.col("lo").cast("double"))
        .withColumn("max_price", F.col("hi").cast("double"))
        .withColumn("count", n.cast("bigint"))
        .drop("n", "s", "q", "lo", "hi", "_nd", "_mean", "_d", "_r0", "_sd")
    )


def typed_listings(listings: DataFrame) -> DataFrame:
    """Listing rows with the price text read as DECIMAL(12,2) (NULL when not a number)."""
    return listings.withColumn("price", C.parse_price("price"))


def _section_key(key: str, category_mode: str, stored: bool = False) -> Column:
    if stored:
        return F.col(key)
    number = C.section_number("section")
    if key == "section_number":
        return number
    if key == "section_category":
        return C.section_category(number, category_mode)
    raise ValueError(f"unknown section key {key!r}")


def partial_statistics(
    listings: DataFrame,
    key: str = "section_number",
    category_mode: str = "round",
    price_is_numeric: bool = False,
    stored_key: bool = False,
) -> DataFrame:
    """Combinable statistics (n, s, q, lo, hi) per event_id, section key and snapshot date.

    Sums are exact, so partials of disjoint row sets merge into exactly the partial
    of their union (``merge_partials``); this is what incremental refreshes store.
    With ``stored_key`` the listings already carry the key column (a cleaned table).
    """
    price = F.col("price") if price_is_numeric else C.parse_price("price")
    return (
        listings.select(
            "event_id",
            _section_key(key, category_mode, stored_key).alias(key),
            F.to_date("query_time").alias("query_date"),
            price.cast(C.PRICE_TYPE).alias("price"),
        )
        .groupBy("event_id", key, "query_date")
        .agg(*_sum_stats(F.col("price")))
    )


def merge_partials(*partials: DataFrame, key: str = "section_number", more: Sequence[Column] = ()) -> DataFrame:
    """Combine partial statistics of the same groups from several row sets, with ``more`` aggregates."""
    out = partials[0]
    for p in partials[1:]:
        out = out.unionByName(p)
    return out.groupBy("event_id", key, "query_date").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), *more,
    )


def statistics_from_partials(partials: DataFrame, games: DataFrame, key: str = "section_number",
                             keep_query_date: bool = False) -> DataFrame:
    """Finish partial statistics into rounded statistics per game, key and days out.

    For one game the snapshot date maps one-to-one onto days out, so each partial
    row is one output row; the join brings in the game date and teams.
    """
    joined = partials.join(game_teams(games), "event_id", "inner").withColumn(
        "days_out", C.days_out("event_date", "query_date")
    )
    extra = ["query_date"] if keep_query_date else []
    return finish_stats(joined).select(
        *STAT_COLUMNS, key, "event_id", "days_out", "count", "away_team", "home_team", *extra
    )


def section_statistics(
    listings: DataFrame,
    games: DataFrame,
    key: str = "section_number",
    category_mode: str = "round",
    price_is_numeric: bool = False,
) -> DataFrame:
    """Price statistics per event_id, section key and days out (inner join to games).

    ``listings`` carries the stored price text unless ``price_is_numeric`` is set,
    in which case ``price`` is already DECIMAL(12,2) (rows from the response ingest).
    """
    partials = partial_statistics(listings, key, category_mode, price_is_numeric)
    return statistics_from_partials(partials, games, key)


def stored_section_prices(clean_listings: DataFrame, games: DataFrame) -> DataFrame:
    """Statistics per game, stored section number and days out, from a cleaned listing table
    (numeric price and a section_number column already written)."""
    partials = partial_statistics(clean_listings, "section_number", price_is_numeric=True, stored_key=True)
    return statistics_from_partials(partials, games, "section_number")


def price_curve(listings: DataFrame, games: DataFrame, price_is_numeric: bool = False) -> DataFrame:
    """Statistics per game, parsed section number and days out (the flagship table)."""
    return section_statistics(listings, games, "section_number", price_is_numeric=price_is_numeric)


def category_prices(listings: DataFrame, games: DataFrame, mode: str = "round") -> DataFrame:
    """Statistics per game, seating category (hundreds, rounded or floored) and days out."""
    return section_statistics(listings, games, "section_category", category_mode=mode)


def weighted_rollup(section_prices: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Count-weighted mean of rounded section means, total count and ``more`` aggregates, per ``keys``.

    Rounded means are turned back into exact cents, so the weighted sum is exact;
    the quotient is divided once as doubles and left unrounded. A zero total gives NULL.
    """
    cents = F.round(F.col("avg_price") * 100).cast("decimal(20,0)")
    weighted = (cents * F.col("count")).cast("decimal(38,0)")
    return (
        section_prices.groupBy(*keys)
        .agg(F.sum(weighted).alias("_w"), F.sum("count").alias("total_observations"), *more)
        .withColumn(
            "overall_avg_price",
            F.when(
                F.col("total_observations") > 0,
                F.col("_w").cast("double") / (F.col("total_observations").cast("double") * 100.0),
            ),
        )
        .withColumn("total_observations", F.col("total_observations").cast("bigint"))
        .drop("_w")
    )


def weighted_price_rollup(section_prices: DataFrame) -> DataFrame:
    """Weighted average price and observations per game and days out, across sections."""
    return weighted_rollup(section_prices, ["event_id", "days_out", "away_team", "home_team"]).select(
        "overall_avg_price", "total_observations", "event_id", "days_out", "away_team", "home_team"
    )


def rule_matches_condition(prices: DataFrame, rules: DataFrame) -> Column:
    """A price row matches a tier rule: same home team (case and trailing spaces ignored)
    and section number in the inclusive range, or in the list when the range is unset."""
    n = prices["section_number"]
    in_range = n.between(rules["section_lo"], rules["section_hi"])
    in_list = F.coalesce(F.array_contains(rules["sections"], n), F.lit(False))
    ranged = rules["section_lo"].isNotNull() & rules["section_hi"].isNotNull()
    return F.when(ranged, F.coalesce(in_range, F.lit(False))).otherwise(in_list)


def tier_rule_matches(section_prices: DataFrame, tier_rules: DataFrame) -> DataFrame:
    """One row per tier rule and matching section price row (rules may overlap)."""
    prices = section_prices.withColumn("_team_key", C.collation_key("home_team"))
    rules = tier_rules.withColumn("_rule_team_key", C.collation_key("home_team")).select(
        "rule_id", "section_lmh", "section_lo", "section_hi", "sections", "_rule_team_key"
    )
    cond = (prices["_team_key"] == rules["_rule_team_key"]) & rule_matches_condition(prices, rules)
    return prices.join(rules, cond, "inner").drop("_team_key", "_rule_team_key", "section_lo", "section_hi", "sections")


TIERS = ("Low", "Med", "High")


def derive_tier_rules(section_prices: DataFrame, teams: DataFrame) -> DataFrame:
    """Seating tiers of every home team of ``teams``, from what its sections ask, in the form of the tier rules.

    A team's priced sections, cheapest first by their count-weighted mean price, are cut into thirds;
    equal prices rank by section number. Sections without a parsed number are left out. A tier
    without sections has no rule.
    """
    priced = section_prices.where("section_number > 0 and count > 0").join(teams.select(F.col("team").alias("home_team")), "home_team", "left_semi")
    means = weighted_rollup(priced, ["home_team", "section_number"])
    # A team has some hundred sections, whatever the number of its listings.
    of_team = Window.partitionBy("home_team")
    rank, n = F.row_number().over(of_team.orderBy("overall_avg_price", "section_number")), F.count("*").over(of_team)
    tier = F.when(3 * rank <= n, 0).when(3 * rank <= 2 * n, 1).otherwise(2)
    tiers = means.select("home_team", "section_number", tier.alias("tier")).groupBy("home_team", "tier").agg(F.sort_array(F.collect_list("section_number")).alias("sections"))
    none = F.lit(None).cast("bigint")
    # At most three rows a team reach this one ordered window.
    return tiers.select(
        F.row_number().over(Window.orderBy("home_team", "tier")).alias("rule_id"), "home_team", none.alias("section_lo"), none.alias("section_hi"), "sections",
        F.get(F.array(*map(F.lit, TIERS)), F.col("tier")).alias("section_lmh"),
    )


def tier_prices(section_prices: DataFrame, tier_rules: DataFrame) -> DataFrame:
    """Weighted roll-up per tier rule, game and days out, in one pass over the statistics."""
    matched = tier_rule_matches(section_prices, tier_rules)
    return weighted_rollup(
        matched, ["rule_id", "section_lmh", "event_id", "days_out", "away_team", "home_team"]
    ).select(
        "rule_id", "overall_avg_price", "total_observations", "event_id", "days_out",
        "away_team", "home_team", "section_lmh",
    )


def raw_section_prices(listings: DataFrame) -> DataFrame:
    """Unrounded mean price and count per game and raw section label.

    Labels group ignoring case and trailing spaces; the smallest original label names the group.
    """
    rows = listings.select("event_id", "section", C.collation_key("section").alias("_key"), C.parse_price("price").alias("price"))
    return (
        dealt_by(rows, "event_id", "_key", tasks=task_count(listings))
        .groupBy("event_id", "_key")
        .agg(
            F.min("section").alias("section"),
            F.sum(C.price_cents("price")).alias("_s"),
            F.count("price").alias("count"),
        )
        # Exact cent sum, one division: the double nearest to the true mean.
        .withColumn("avg_price", F.when(F.col("count") > 0, F.col("_s").cast("double") / (F.col("count") * 100.0)))
        .select("section", "event_id", "avg_price", "count")
    )


def listings_with_games(listings: DataFrame, games: DataFrame) -> DataFrame:
    """Every listing joined to its (distinct) game, with days and years to the game."""
    g = distinct_games(games).select("event_id", "game_index", "event_date", "description")
    # Row-level join: a hot game's rows are spread over several tasks.
    return spread_join(listings, g, ["event_id"], "inner", broadcast_rows=BROADCAST_SHORT_ROWS).select(
        "row_index", "event_id", "price", "query_time", "row", "seats", "section", "zone",
        "game_index", "event_date", "description",
        C.days_out("event_date", "query_time").alias("days_out"),
        C.years_out("event_date", "query_time").alias("years_out"),
    )


def days_out_histogram(listings: DataFrame, games: DataFrame) -> DataFrame:
    """Listing observations per days-out value; counted per game and date before the join."""
    per_day = listings.groupBy("event_id", F.to_date("query_time").alias("query_date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    g = distinct_games(games).select("event_id", "event_date")
    return (
        per_day.join(g, "event_id", "inner")
        .groupBy(C.days_out("event_date", "query_date").alias("days_out"))
        .agg(F.sum("n").cast("bigint").alias("count"))
    )


def listings_per_game(listings: DataFrame, games: DataFrame) -> DataFrame:
    """Listing rows per game with the game's stored columns; games without listings are absent."""
    counts = listings.groupBy("event_id").agg(F.count(F.lit(1)).alias("listing_count"))
    return distinct_games(games).join(counts, "event_id", "inner").select(
        "event_id", "game_index", "event_date", "description", "venue_name", "genre_parent",
        "ancestor_genre_ids", "listing_count",
    )


def section_price_quantiles(listings: DataFrame, games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile price per game and days out.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    1/accuracy), so a hot game never gathers its rows into one buffer.
    """
    priced = listings.select(
        "event_id", F.to_date("query_time").alias("query_date"),
        C.parse_price("price").cast("double").alias("price"),
    )
    per_day = priced.groupBy("event_id", "query_date").agg(
        F.count("price").alias("count"),
        F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy).alias("_p"),
    )
    g = distinct_games(games).select("event_id", "event_date")
    return per_day.join(g, "event_id", "inner").select(
        "event_id",
        C.days_out("event_date", "query_date").alias("days_out"),
        F.col("count").cast("bigint").alias("count"),
        F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p90"),
    )


def price_days_out_trend(listings: DataFrame, games: DataFrame) -> DataFrame:
    """Least-squares line price = intercept + slope * days_out per game.

    Uses exact sufficient statistics reduced per (game, snapshot date) first, so
    a game with many rows is summed map-side. Fewer than two distinct days out
    leaves the line undefined (NULL slope and intercept).
    """
    priced = listings.select(
        "event_id", F.to_date("query_time").alias("query_date"), C.parse_price("price").alias("price")
    ).where(F.col("price").isNotNull())
    per_day = priced.groupBy("event_id", "query_date").agg(
        F.count(F.lit(1)).alias("m"), F.sum(C.price_cents("price")).alias("sy")
    )
    g = distinct_games(games).select("event_id", "event_date")
    x = C.days_out("event_date", "query_date").cast("decimal(20,0)")
    pts = per_day.join(g, "event_id", "inner").select(
        "event_id", "m", "sy", x.alias("x")
    )
    sums = pts.groupBy("event_id").agg(
        F.sum("m").alias("n"),
        F.count(F.lit(1)).alias("distinct_x"),
        F.sum(F.col("x") * F.col("m")).alias("sx"),
        F.sum(F.col("x") * F.col("x") * F.col("m")).alias("sxx"),
        F.sum("sy").alias("sy"),
        F.sum(F.col("x") * F.col("sy")).alias("sxy"),
    )
    n = F.col("n").cast("decimal(20,0)")
    # Exact integer numerators (prices in cents); one double division at the end.
    sxx_c = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("decimal(38,0)")
    sxy_c = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("decimal(38,0)")
    slope = sxy_c.cast("double") / sxx_c.cast("double") / 100.0
    fit = F.col("distinct_x") >= 2
    return sums.select(
        "event_id",
        F.col("n").cast("bigint").alias("n"),
        F.when(fit, slope).alias("slope"),
        F.when(
            fit,
            (F.col("sy").cast("double") / 100.0 - slope * F.col("sx").cast("double")) / F.col("n").cast("double"),
        ).alias("intercept"),
    )


def tier_prices_by_insert(spark, section_prices: DataFrame, tier_rules: DataFrame, store, name: str) -> DataFrame:
    """Build the tier table one rule at a time: create it from the first rule's roll-up,
    then append each further rule's roll-up with columns matched by position.

    The loop runs over the rule ids only (a small dimension table); every roll-up
    is a distributed aggregation over the stored section statistics. The result
    equals ``tier_prices`` as a bag; ``tier_prices`` does the same in one pass.
    """
    rule_ids = sorted(r["rule_id"] for r in tier_rules.select("rule_id").distinct().collect())
    table = None
    for i, rule_id in enumerate(rule_ids):
        rollup = tier_prices(section_prices, tier_rules.where(F.col("rule_id") == rule_id))
        if i == 0:
            table = store.replace(name, rollup)
        else:
            # Positional insert: the roll-up's columns take the table's names in order.
            table = store.append(name, rollup.toDF(*store.read(name).columns))
    if table is None:
        table = store.replace(name, tier_prices(section_prices, tier_rules))
    return table


def price_report(statistics: DataFrame, games: DataFrame, key: str) -> DataFrame:
    """Report rows: game label, days out, section key, mean and deviation, teams, count."""
    labels = distinct_games(games).select("event_id", C.game_id("event_date", "description").alias("game_id"))
    return statistics.join(labels, "event_id", "inner").select(
        "event_id", "game_id", "days_out", key, "avg_price", "price_stdev", "away_team", "home_team", "count"
    )


PREVIEW_ORDER = ["event_id", "query_time", "row_index", "section", "seats", "row", "zone", "price", "game_index"]


def preview_rows(joined: DataFrame, n: int) -> DataFrame:
    """First ``n`` rows in a total order (NULLs first; text by code point): a bounded top-k."""
    return joined.orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]).limit(n)


def section_supply_curve(listings: DataFrame, games: DataFrame, mode: str = "round") -> DataFrame:
    """Listings on offer per game, seating category and days out, beside the price statistics.

    listing_rows counts every observation, priced_rows those with a numeric price,
    snapshots the distinct snapshot times. Reduced per (game, category, snapshot
    date) before the join, like the price statistics.
    """
    number = C.section_number("section")
    per_day = (
        listings.select(
            "event_id",
            C.section_category(number, mode).alias("section_category"),
            F.to_date("query_time").alias("query_date"),
            "query_time",
            C.parse_price("price").alias("_p"),
        )
        .groupBy("event_id", "section_category", "query_date", "query_time")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count("_p").alias("_priced"))
        .groupBy("event_id", "section_category", "query_date")
        .agg(
            F.sum("_rows").cast("bigint").alias("listing_rows"),
            F.sum("_priced").cast("bigint").alias("priced_rows"),
            F.count(F.lit(1)).alias("snapshots"),
        )
    )
    return per_day.join(game_teams(games), "event_id", "inner").select(
        "event_id", "section_category", C.days_out("event_date", "query_date").alias("days_out"),
        "listing_rows", "priced_rows", "snapshots", "away_team", "home_team",
    )


def venue_price_index(section_prices: DataFrame, games: DataFrame) -> DataFrame:
    """Count-weighted average price per venue and days out across the venue's games.

    The rounded section means are weighted by their counts, as in the other
    roll-ups; games counts the distinct games behind each row. A missing venue is
    its own group.
    """
    venues = distinct_games(games).select("event_id", "venue_name")
    rows = section_prices.join(venues, "event_id", "inner")
    return weighted_rollup(rows, ["venue_name", "days_out"], F.count_distinct("event_id").alias("games")).select(
        "venue_name", "days_out", "overall_avg_price", "total_observations", "games"
    )


def price_alerts(listings: DataFrame, min_drop: float = 0.2) -> DataFrame:
    """Game sections whose cheapest asking price fell by at least ``min_drop`` (a share of the
    earlier price) between two consecutive priced snapshots.

    Rows are reduced to the cheapest price per (game, section number, snapshot)
    first, so the window per game section holds one row per snapshot.
    """
    cheapest = (
        listings.select("event_id", C.section_number("section").alias("section_number"), "query_time",
                        C.parse_price("price").alias("_p"))
        .where(F.col("_p").isNotNull())
        .groupBy("event_id", "section_number", "query_time")
        .agg(F.min("_p").alias("price"))
    )
    w = Window.partitionBy("event_id", "section_number").orderBy("query_time")
    steps = cheapest.select(
        "event_id", "section_number",
        F.lag("query_time").over(w).alias("previous_time"), "query_time",
        F.lag("price").over(w).alias("_prev"), "price",
    )
    drop = (F.col("_prev") - F.col("price")) / F.col("_prev")
    # Exact decimal test, no division: prev - price >= share * prev.
    share = F.lit(Decimal(str(min_drop)))
    fell = (F.col("_prev") - F.col("price")) >= share * F.col("_prev")
    return steps.where((F.col("_prev") > 0) & fell).select(
        "event_id", "section_number", "previous_time", "query_time",
        F.col("_prev").cast("double").alias("previous_price"), F.col("price").cast("double").alias("price"),
        drop.cast("double").alias("drop_share"),
    )
