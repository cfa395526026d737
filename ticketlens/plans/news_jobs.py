"""News coverage jobs: article counts per team and the landed search pages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ticketlens.operators import news, prices
from ticketlens.sources import responses as R
from ticketlens.sources.tables import TableSource, TableStore
from ticketlens.streaming.landing import BATCH_COLUMN, exactly_once_writer, next_batch

DEFAULT_AS_OF = _dt.datetime(2026, 3, 15, 12, 0, 0)


def team_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The teams the news job searches, with their league genre."""
    return news.team_dimension(TableSource(spark, data_dir).teams())


def team_article_counts(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF, days: int = 10
) -> DataFrame:
    """Distinct articles mentioning each team in the trailing window of calendar days."""
    src = TableSource(spark, data_dir)
    return news.team_article_counts(src.articles(), src.teams(), as_of, days)


def daily_team_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing ten-day mention counts for every team and every day of the article span."""
    src = TableSource(spark, data_dir)
    return news.daily_team_coverage(src.articles(), src.teams())


def record_article_counts(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Hit counts read from landed news pages, appended to ``article_counts``; unreadable
    pages go to ``news_rejects``."""
    store = store or TableStore.for_new_run(spark)
    writer = exactly_once_writer(
        store, R.news_pages, lambda pages: {"news_rejects": R.news_rejects(pages), "article_counts": R.article_count_rows(pages)}, "news_ids"
    )
    writer(TableSource(spark, data_dir).responses().where("kind = 'news'"), next_batch(store, "news_ids"))
    return store.read("article_counts").drop(BATCH_COLUMN)


def news_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """News pages whose hit count could not be read, with the reason."""
    return R.news_rejects(R.news_pages(TableSource(spark, data_dir).responses()))


def coverage_price_effect(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """How asking prices go with the home team's news coverage; the panel behind it is stored as ``price_coverage_panel``."""
    src = TableSource(spark, data_dir)
    store = store or TableStore.for_new_run(spark)
    daily = prices.weighted_price_rollup(prices.price_curve(src.listings(), src.games()))
    panel = news.price_coverage_panel(daily, news.daily_team_coverage(src.articles(), src.teams()), src.games())
    return news.coverage_price_effect(store.replace("price_coverage_panel", panel))
