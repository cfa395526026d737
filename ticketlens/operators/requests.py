"""Search request tables: one row per genre, game or team with the URL to fetch.

Fetching happens outside Spark; these tables are what a fetcher consumes, and
every stored game gets its request (none is skipped).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import columns as C
from ticketlens.operators.prices import distinct_games

CATALOG_BASE_URL = "https://catalog.example.test/select?"
NEWS_BASE_URL = "https://news.example.test/results?"

# Query text and field lists of the catalog searches (already URL-encoded).
CATALOG_QUERY_PREFIX = "q=documentType:event%20AND%20event_date:[NOW%20TO%20*]%20AND%20ancestorGenreIds:"
CATALOG_FIELDS = "&fl=event_id+description+ancestorGenreIds+event_date"
LISTING_QUERY_PREFIX = "q=documentType:ticket%20AND%20event_id:"
LISTING_FIELDS = "&fl=curr_price+section+row_desc+seats+zonedesc"
NEWS_SUFFIX = "&dims=5&dateFilter=GO"


def catalog_requests(genres: DataFrame, base_url: str = CATALOG_BASE_URL) -> DataFrame:
    """Upcoming games under each genre, with the fields the catalog job reads."""
    return genres.select(
        "genre_id",
        F.concat(F.lit(base_url + CATALOG_QUERY_PREFIX), F.col("genre_id").cast("string"), F.lit(CATALOG_FIELDS)).alias("url"),
    )


def listing_requests(games: DataFrame, base_url: str = CATALOG_BASE_URL) -> DataFrame:
    """The listing search of every distinct stored game."""
    return distinct_games(games.select("event_id")).select(
        "event_id",
        F.concat(F.lit(base_url + LISTING_QUERY_PREFIX), F.col("event_id").cast("string"), F.lit(LISTING_FIELDS)).alias("url"),
    )


def search_date(ts: Column) -> Column:
    """Unpadded month, day and four-digit year joined by an encoded slash (3%2F5%2F2026)."""
    return F.concat_ws("%2F", F.date_format(ts, "M"), F.date_format(ts, "d"), F.date_format(ts, "yyyy"))


def news_requests(
    teams: DataFrame,
    as_of: _dt.datetime | str,
    days: int = 10,
    base_url: str = NEWS_BASE_URL,
) -> DataFrame:
    """News search of each team over the trailing ``days`` ending at ``as_of``.

    Team names are form-encoded only inside the URL (space as '+', UTF-8 bytes as %XX).
    """
    end = _dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    begin = end - _dt.timedelta(days=days)
    b = C.wall_clock(begin)
    e = C.wall_clock(end)
    url = F.concat(
        F.lit(base_url + "startDate="), search_date(b),
        F.lit("&endDate="), search_date(e),
        F.lit("&searchString="), F.url_encode("team"),
        F.lit(NEWS_SUFFIX),
    )
    return teams.select("team", b.alias("begin_time"), e.alias("end_time"), url.alias("url"))
