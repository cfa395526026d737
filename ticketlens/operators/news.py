"""News coverage: which teams the articles mention, per window and per day.

Mentions are found with an equi-join instead of testing every team against
every article: each article (inside the date window) is turned into its
distinct word n-grams of the lengths that team names have, and those are joined
to the normalized team names. The work grows with the article text, never with
articles x teams.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import columns as C
from ticketlens.functions import text as T
from ticketlens.operators.joins import spread_join


def _as_datetime(value: _dt.datetime | str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def team_keys(teams: DataFrame) -> DataFrame:
    """team, its normalized phrase (words joined by one space) and its word count."""
    words = T.word_array("team")
    return teams.select("team", F.array_join(words, " ").alias("_phrase"), F.size(words).alias("_words"))


def team_mentions(articles: DataFrame, teams: DataFrame) -> DataFrame:
    """Distinct (team, article_id, published date) for every article text naming a team.

    A repeated article_id is an exact copy with the same date, so each (team, article)
    appears once.

    The team name lengths (a handful of integers) are read once to size the n-grams.
    """
    keys = team_keys(teams).where(F.col("_words") > 0)
    lengths = [r["_words"] for r in keys.select("_words").distinct().collect()]
    words = articles.where(F.col("text").isNotNull()).select(
        "article_id", F.to_date("published_at").alias("published_date"), T.word_array("text").alias("_words")
    )
    grams = words.select(
        "article_id", "published_date",
        F.explode(T.ngrams_of_lengths(F.col("_words"), lengths)).alias("_phrase"),
    )
    # One team may be named in most articles: its phrase is spread over several tasks.
    hits = spread_join(grams, keys.select("team", "_phrase"), ["_phrase"], "inner")
    return hits.select("team", "article_id", "published_date").distinct()


def team_article_counts(
    articles: DataFrame,
    teams: DataFrame,
    as_of: _dt.datetime | str,
    days: int = 10,
) -> DataFrame:
    """Distinct articles per team published on calendar dates [as_of - days, as_of]; zero when none."""
    end = _as_datetime(as_of)
    begin = end - _dt.timedelta(days=days)
    lo, hi = begin.date(), end.date()
    # Same window twice: as a timestamp range the Parquet scan can use, and as dates.
    in_window = articles.where(
        (F.col("published_at") >= C.wall_clock(lo))
        & (F.col("published_at") < C.wall_clock(hi + _dt.timedelta(days=1)))
    )
    # Mentions are distinct (team, article) pairs already: a plain count is the distinct count.
    counts = team_mentions(in_window, teams).groupBy("team").agg(F.count(F.lit(1)).alias("count"))
    return teams.select("team").join(counts, "team", "left").select(
        "team",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        C.wall_clock(begin).alias("begin_time"),
        C.wall_clock(end).alias("end_time"),
    )


def daily_team_coverage(articles: DataFrame, teams: DataFrame, trailing_days: int = 10) -> DataFrame:
    """For each team and each date of the article span, distinct articles mentioning the team
    published in the trailing window [day - trailing_days, day].

    An article has one publication date, so per-date distinct counts add up to
    distinct counts over the window: a range window per team sums them.
    """
    span = articles.agg(F.min(F.to_date("published_at")).alias("lo"), F.max(F.to_date("published_at")).alias("hi"))
    bounds = span.first()
    if bounds is None or bounds["lo"] is None:
        return teams.select("team", F.lit(None).cast("date").alias("day"), F.lit(0).cast("bigint").alias("count")).limit(0)
    daily = (
        team_mentions(articles, teams)
        .groupBy("team", F.col("published_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("_daily"))
    )
    spine = teams.select("team", F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias("day"))
    filled = spine.join(daily, ["team", "day"], "left").withColumn("_daily", F.coalesce("_daily", F.lit(0)))
    ordinal = F.datediff("day", F.lit(bounds["lo"]))
    w = Window.partitionBy("team").orderBy(ordinal).rangeBetween(-trailing_days, 0)
    return filled.select("team", "day", F.sum("_daily").over(w).cast("bigint").alias("count"))


def team_dimension(teams: DataFrame) -> DataFrame:
    """The teams the news job searches, with their league genre."""
    return teams.select("team", "league_genre_id")


def price_coverage_panel(daily_prices: DataFrame, coverage: DataFrame, games: DataFrame) -> DataFrame:
    """Average price per game and days out beside ``articles``, the home team's coverage on that snapshot date.

    ``daily_prices`` are the roll-ups over all sections, ``coverage`` the trailing counts per team and
    day. Rows without observations, or without a count for the home team on that day, are left out.
    """
    dates = games.dropDuplicates(["event_id"]).select("event_id", F.to_date("event_date").alias("_date"))
    priced = daily_prices.where("total_observations > 0").join(dates, "event_id")
    day = F.date_sub("_date", F.col("days_out").cast("int"))
    counts = coverage.select(F.col("team").alias("home_team"), "day", F.col("count").alias("articles"))
    return priced.withColumn("day", day).join(counts, ["home_team", "day"]).select("home_team", "event_id", "days_out", "articles", "overall_avg_price")


def coverage_price_effect(panel: DataFrame) -> DataFrame:
    """How prices move with news coverage and with days out, per home team, with a level of its own for every game.

    An ordinary least-squares fit. Levels per game drop out when all columns are taken as differences
    from their mean in the game, so each game gives a few sums and each team two equations. Without a
    unique solution both coefficients are NULL.
    """
    columns = {"a": F.col("articles").cast("decimal(20,0)"), "d": F.col("days_out").cast("decimal(20,0)")}
    price, n = F.col("overall_avg_price"), F.col("n").cast("double")
    game = panel.groupBy("home_team", "event_id").agg(
        F.count("*").alias("n"), F.sum(price).alias("y"),
        *[F.sum(c).alias(k) for k, c in columns.items()],
        *[F.sum(c * price).alias(f"{k}y") for k, c in columns.items()],
        *[F.sum(columns[i] * columns[j]).alias(i + j) for i, j in ("aa", "ad", "dd")],
    )

    def within(i: str, j: str) -> Column:
        """Sum of products of two columns' differences from their means in a game; exact up to the division for whole numbers."""
        if j == "y":
            return F.col(i + j) - F.col(i).cast("double") * F.col(j) / n
        return (F.col(i + j) * F.col("n") - F.col(i) * F.col(j)).cast("double") / n

    team = game.groupBy("home_team").agg(
        F.count("*").alias("games"), F.sum("n").cast("bigint").alias("observations"), *[F.sum(within(*p)).alias(f"s{p}") for p in ("aa", "ad", "dd", "ay", "dy")]
    )
    saa, sad, sdd, say, sdy = (F.col(f"s{p}") for p in ("aa", "ad", "dd", "ay", "dy"))
    determinant = saa * sdd - sad * sad
    # Rounding leaves a tiny determinant where one column follows from the other.
    unique = determinant > 1e-9 * saa * sdd
    return team.select(
        "home_team", "games", "observations",
        F.when(unique, (sdd * say - sad * sdy) / determinant).alias("price_per_article"),
        F.when(unique, (saa * sdy - sad * say) / determinant).alias("price_per_day"),
    )
