"""Scalar parsing rules on hand-made edge cases."""

import datetime as dt

import pytest

from ticketlens.functions import columns as C


@pytest.mark.parametrize("section,number,category", [
    ("Loge 49", 49, 0), ("Loge 50", 50, 1), ("Club 149", 149, 1), ("Club 150", 150, 2),
    ("Suite 12A", 12, 0), ("Suite 12.7", 12, 0), ("Box 007", 7, 0), ("101-102", 101, 1),
    ("Suite A12", 0, None), ("Floor", 0, None), ("Box -5", 0, None), ("", 0, None),
    ("Box 101 ", 0, None), ("Upper Level 2O4", 2, 0), ("Row 99999999999999999999", 0, None),
    ("Sección Baja 105", 105, 1), (None, None, None),
])
def test_section_number_and_category(spark, section, number, category):
    df = spark.createDataFrame([(section,)], "section string")
    row = df.select(C.section_number("section").alias("n")).select(
        "n", C.section_category("n").alias("c"), C.section_category("n", "floor").alias("f")).first()
    assert row.n == number and row.c == category
    assert row.f == (None if number in (None, 0) else number // 100)


@pytest.mark.parametrize("text,expected", [
    ("120.50", "120.50"), ("92.3", "92.30"), ("", None), ("NaN", None), ("N/A", None), (None, None),
    ("7", "7.00"), ("1e5", None), ("abc", None),
])
def test_parse_price(spark, text, expected):
    got = spark.createDataFrame([(text,)], "p string").select(C.parse_price("p")).first()[0]
    assert (None if got is None else str(got)) == expected


@pytest.mark.parametrize("description,away,home", [
    ("A at B Tickets (Opener)", "A", "B"),
    ("A at B at Arena Tickets", "A", "Arena"),
    ("All-Star Game Tickets", "All-Star Game Tickets", "All-Star Game"),
    ("A AT B Tickets", "A AT B Tickets", "A AT B"),
    ("a at b tickets", "a", "b tickets"),
    (None, None, None),
])
def test_teams(spark, description, away, home):
    row = spark.createDataFrame([(description,)], "d string").select(C.away_team("d"), C.home_team("d")).first()
    assert tuple(row) == (away, home)


def test_days_and_labels_ignore_session_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2015, 1, 5, 0, 1), dt.datetime(2015, 1, 4, 23, 59)),
         (dt.datetime(2016, 12, 31, 0, 30), dt.datetime(2017, 1, 1, 9, 0))],
        "e timestamp_ntz, q timestamp_ntz")
    for zone in ["UTC", "America/New_York", "Asia/Tokyo"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = df.select(C.days_out("e", "q"), C.julian_day("e"), C.year_day_label("e"), C.years_out("e", "q")).collect()
        assert [tuple(r) for r in rows] == [(1, "005", "2015_005", 0), (-1, "366", "2016_366", -1)]
    spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize("text,phrase,hit", [
    ("Capital Comets at X", "Capital Comets", True),
    ("CAPITAL-COMETS rally", "capital comets", True),
    ("Capital Cometsville", "Capital Comets", False),
    (None, "Capital Comets", None),
    ("Saint-Éloi Voyageurs win", "saint éloi voyageurs", True),
])
def test_contains_phrase(spark, text, phrase, hit):
    got = spark.createDataFrame([(text,)], "t string").select(C.contains_phrase("t", phrase)).first()[0]
    assert got == hit


def test_parameters_are_wall_clock_in_any_zone(spark):
    import os

    from tests.conftest import data_dir
    from ticketlens.plans import catalog_jobs, news_jobs

    results = []
    for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            upcoming = sorted(r.event_id for r in catalog_jobs.upcoming_games(spark, data_dir("sf0.001")).collect())
            counts = sorted(tuple(r) for r in news_jobs.team_article_counts(spark, data_dir("sf0.001")).collect())
            requests = sorted(tuple(r) for r in catalog_jobs.news_requests(spark, data_dir("sf0.001")).collect())
            results.append((upcoming, counts, requests))
        finally:
            spark.conf.unset("spark.sql.session.timeZone")
    assert results[0] == results[1] == results[2]
    assert results[0][1][0][2] == dt.datetime(2026, 3, 5, 12, 0) and os.environ["TEST_DATA_DIR"]
