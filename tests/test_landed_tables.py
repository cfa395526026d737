"""Tables stored as folders, repeated and stopped ingests, and odd response bodies."""

import datetime as dt

import pytest

from ticketlens.operators.catalog import genre_ancestor_closure
from ticketlens.plans import incremental_jobs, news_jobs
from ticketlens.sources import responses as R
from ticketlens.sources import schemas
from ticketlens.sources.tables import TableStore
from ticketlens.streaming import response_streams

AT = dt.datetime(2026, 1, 2, 3)
# Made-up response bodies.
DOC = (
    '<doc><float name="curr_price">{}</float><str name="section">A <!-- c -->4</str><str name="seats">1</str>'
    '<str name="zonedesc">Z</str><str name="row_desc">B</str></doc>'
)
BODIES = {
    "two": f"<response><result>{DOC.format(1)}</result><result>{DOC.format(2)}</result></response>",
    "root": f'<?xml version="1.0"?>\n<response>{DOC.format(3)}</response>\n',
    "tail": f"<response><result>{DOC.format(4)}</result></response>rest",
    "second": f"<response><result>{DOC.format(5)}</result></response><response/>",
    "cut": "<response><result><doc>",
    "gone": None,
}
NEWS = f'<div class="{R.RESULTS_HEADER_CLASS}">42 results</div>'


@pytest.fixture
def landed(spark, tmp_path):
    rows = [(k, "listings", 7, None, None, AT, body) for k, body in BODIES.items()]
    rows += [("n1", "news", None, None, "T", AT, NEWS), ("n2", "news", None, None, "T", AT, "none")]
    folder = str(tmp_path / "data")
    spark.createDataFrame(rows, schemas.RESPONSES).repartition(3).write.parquet(f"{folder}/responses.parquet")
    return folder


def test_streams_read_folders(spark, landed, tmp_path):
    got = response_streams.listing_snapshot_stream(spark, landed, TableStore(spark, str(tmp_path / "s1")))
    assert got.count() == 3
    got = response_streams.news_count_stream(spark, landed, TableStore(spark, str(tmp_path / "s2")))
    assert [r["count"] for r in got.collect()] == [42]


def test_streams_of_nothing(spark, tmp_path):
    spark.createDataFrame([], schemas.RESPONSES).write.parquet(f"{tmp_path}/responses.parquet")
    got = response_streams.listing_snapshot_stream(spark, str(tmp_path), TableStore(spark, str(tmp_path / "s")))
    assert got.count() == 0 and "price" in got.columns


def test_a_second_count_run_adds_nothing(spark, landed, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        assert news_jobs.record_article_counts(spark, landed, store).count() == 1
        assert store.read("news_rejects").count() == 1


def test_deep_genre_chain(spark):
    rows = [(i, f"g{i}", False, i - 1 if i else None, list(range(i))[::-1]) for i in range(12)]
    genres = spark.createDataFrame(rows, "genre_id bigint, description string, leaf boolean, genre_parent bigint, ancestor_genre_ids array<bigint>")
    got = {r.genre_id: (r.ancestors, r.matches_stored) for r in genre_ancestor_closure(genres).collect()}
    assert got == {r[0]: (r[4], True) for r in rows}


def _game_page(*games):
    """A made-up catalog page of (event_id, description) documents."""
    docs = "".join(
        f'<doc><str name="event_id">{e}</str><date name="event_date">2026-03-04T23:00:00Z</date><str name="description">{d}</str>'
        '<arr name="ancestorGenreIds"><str>1</str></arr></doc>' for e, d in games
    )
    return f"<response><result>{docs}</result></response>"


def _land_pages(spark, folder, pages):
    rows = [(name, "games", None, 1, None, AT + dt.timedelta(days=day), body) for name, day, body in pages]
    spark.createDataFrame(rows, schemas.RESPONSES).write.parquet(f"{folder}/responses.parquet")
    stored = [(1, 0, AT, "stored", "V", 1, [1])]
    spark.createDataFrame(stored, schemas.GAMES).write.parquet(f"{folder}/games.parquet")
    return str(folder)


@pytest.mark.parametrize("stop_at", ["staged", "section_price_partials", "section_prices", "folded"])
def test_a_stopped_price_refresh_counts_rows_once(spark, landed, tmp_path, monkeypatch, stop_at):
    spark.createDataFrame([(7, 0, AT, "A at B", "V", 1, [1])], schemas.GAMES).write.parquet(f"{landed}/games.parquet")
    seen = [(0, 7, "5", AT, "B", "1", "A 4", "Z"), (1, 7, "5", AT - dt.timedelta(days=1), "B", "1", "A 4", "Z")]
    spark.createDataFrame(seen, schemas.LISTINGS).write.parquet(f"{landed}/listings.parquet")
    store = TableStore(spark, str(tmp_path / "store"))
    record, overwrite = incremental_jobs._record, incremental_jobs._overwrite_partitions

    def stops(real, place):
        def call(*args):
            if args[place] == stop_at:
                raise RuntimeError("stopped")
            real(*args)

        return call

    monkeypatch.setattr(incremental_jobs, "_record", stops(record, 2))
    monkeypatch.setattr(incremental_jobs, "_overwrite_partitions", stops(overwrite, 1))
    with pytest.raises(RuntimeError):
        incremental_jobs.incremental_price_curve_refresh(spark, landed, store)
    monkeypatch.setattr(incremental_jobs, "_record", record)
    monkeypatch.setattr(incremental_jobs, "_overwrite_partitions", overwrite)
    for _ in range(2):
        # One stored and three ingested rows on the first day, one stored row on the day before.
        stats = incremental_jobs.incremental_price_curve_refresh(spark, landed, store)
        assert sorted(r["count"] for r in stats.collect()) == [1, 4]
