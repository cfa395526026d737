"""Forecast, schedule versions, coverage effect and derived tiers, on small made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest

from ticketlens.operators import catalog, news, prices
from ticketlens.plans import price_jobs
from ticketlens.sources import schemas
from ticketlens.sources.tables import TableStore

PRICES = "home_team string, event_id bigint, section_number bigint, days_out bigint, avg_price double, count bigint, away_team string"


def test_versions_of_a_game(spark):
    def at(hour):
        return dt.datetime(2026, 3, 1, hour)

    a, b = dt.datetime(2026, 4, 1, 20), dt.datetime(2026, 4, 4, 1)
    readings = [
        ("r1", 0, at(1), 7, a, "x", [1, None]), ("r2", 0, at(2), 7, a, "x", [1, None]),
        ("r3", 0, at(3), 7, b, "x", [1, None]),
        ("r4", 0, at(4), 7, b, "x", [1, None]), ("r4", 1, at(4), 7, a, "x", [1, None]),  # the last document counts
        ("r5", 9, at(5), 7, b, "x", None), ("r50", 0, at(5), 7, None, None, None),  # the greater response counts
        ("r6", 0, at(5), None, a, "x", None), ("r6", 1, at(9), 8, a, "X", None),
    ]
    random.Random(1).shuffle(readings)
    rows = spark.createDataFrame(readings, "response_id string, doc_position bigint, fetched_at timestamp_ntz, event_id bigint, event_date timestamp_ntz, description string, ancestor_genre_ids array<bigint>")
    got = catalog.game_schedule_history(rows).orderBy("event_id", "version").collect()
    assert [(r.event_id, r.version, r.event_date, r.valid_from, r.valid_to, r.readings, r.days_moved) for r in got] == [
        (7, 1, a, at(1), at(3), 2, None), (7, 2, b, at(3), at(4), 1, 3), (7, 3, a, at(4), at(5), 1, -3), (7, 4, None, at(5), None, 1, None),
        (8, 1, a, at(9), None, 1, None),
    ]
    assert catalog.game_schedule_history(rows.limit(0)).count() == 0


def test_coverage_effect_is_a_least_squares_fit(spark):
    rng = np.random.default_rng(3)
    panel = []
    for game in range(5):
        for day in range(rng.integers(1, 12)):
            articles = int(rng.integers(0, 9))
            panel.append(("A", game, day, articles, 100.0 * game + 2.5 * articles - 0.5 * day + rng.normal()))
    x = np.array([[g == k for k in range(5)] + [articles, day] for _, g, day, articles, _ in panel], dtype=float)
    want = np.linalg.lstsq(x, np.array([row[4] for row in panel]), rcond=None)[0][5:]
    # No unique solution: coverage never varies in a game, follows the days, or there is one row.
    panel += [("B", 10 + g, d, g, 5.0 * d) for g in range(3) for d in range(4)]
    panel += [("C", 20 + g, d, 3 * d + g, 1.7 * d) for g in range(3) for d in range(7)] + [("D", 30, 1, 1, 9.0)]
    schema = "home_team string, event_id bigint, days_out bigint, articles bigint, overall_avg_price double"

    def fit(rows):
        return {r.home_team: r for r in news.coverage_price_effect(spark.createDataFrame(rows, schema).repartition(3)).collect()}

    got = fit(panel)
    assert (got["A"].price_per_article, got["A"].price_per_day) == pytest.approx(tuple(want))
    assert (got["A"].games, got["A"].observations) == (5, len(x))
    assert all(got[team].price_per_article is None and got[team].price_per_day is None for team in "BCD")
    dearer = fit([(*row[:4], row[4] + (row[1] == 2)) for row in panel])
    assert (dearer["A"].price_per_article, dearer["A"].price_per_day) == pytest.approx(tuple(want))


def test_tiers_cover_every_priced_section(spark, tmp_path):
    rows = [("A", 1, s, d, 10.0 * s + d, 2, "B") for s in range(1, 8) for d in (0, 2)] + [("A", 1, 0, 0, 1.0, 1, "B"), ("A", 1, 99, 0, None, 0, "B")]
    rows += [("B", 2, s, 0, 5.0, 1, "A") for s in (30, 4)] + [("other", 3, 1, 0, 5.0, 1, "A"), (None, 4, 1, 0, 5.0, 1, None)]
    table = spark.createDataFrame(rows, PRICES)
    teams = spark.createDataFrame([("A", 1, "x"), ("B", 1, "y"), ("C", 1, "z")], schemas.TEAMS)
    rules = TableStore(spark, str(tmp_path)).replace("derived_tier_rules", prices.derive_tier_rules(table, teams))
    assert [tuple(r) for r in rules.orderBy("rule_id").collect()] == [
        (1, "A", None, None, [1, 2], "Low"), (2, "A", None, None, [3, 4], "Med"), (3, "A", None, None, [5, 6, 7], "High"),
        (4, "B", None, None, [4], "Med"), (5, "B", None, None, [30], "High"),
    ]
    found = {(r.rule_id, r.days_out): r.overall_avg_price for r in prices.tier_prices(table, rules).collect()}
    assert found == {(1, 0): 15, (1, 2): 17, (2, 0): 35, (2, 2): 37, (3, 0): 60, (3, 2): 62, (4, 0): 5, (5, 0): 5}


@pytest.fixture
def season(spark, tmp_path):
    """Two arenas with dear low sections; game 3 and section 300 have no past prices."""
    rng = random.Random(4)
    start = dt.datetime(2026, 3, 1)
    games = [(e, e, start + dt.timedelta(days=40 + e), f"V at {'HG'[e % 2]} Tickets", None, 5, None) for e in range(4)]
    rows = []
    for n in range(3000):
        event, section, day = rng.randrange(4), rng.choice([101, 102, 201, 202, 300]), rng.randrange(30)
        if day < 14 and (event == 3 or section == 300):
            continue
        price = (300 if section < 200 else 60) * (2 if event % 2 else 1) * rng.uniform(0.9, 1.1)
        rows.append((n, event, f"{price:.2f}", start + dt.timedelta(days=day), "A", "1", f"S {section}", None))

    def write(folder, listings):
        for name, schema, table in (("games", schemas.GAMES, games), ("listings", schemas.LISTINGS, listings)):
            spark.createDataFrame(table, schema).write.parquet(f"{tmp_path}/{folder}/{name}.parquet")
        return f"{tmp_path}/{folder}"

    return write, rows


def test_forecast(spark, season, tmp_path):
    write, rows = season
    as_of = dt.datetime(2026, 3, 15)
    store = TableStore(spark, str(tmp_path / "store"))
    got = price_jobs.price_forecast(spark, write("first", rows), as_of, store).collect()
    assert {(r.event_id, r.section_number) for r in got} == {(e, s) for e in range(4) for s in (101, 102, 201, 202, 300)}
    assert all(r.predicted_price > 0 for r in got)
    errors = store.read("forecast_errors").first()
    assert errors.predicted_error < 0.5 * errors.simple_error
    # Later prices change no prediction.
    other = [(*r[:2], "1.00" if r[3] >= as_of else r[2], *r[3:]) for r in rows]
    again = price_jobs.price_forecast(spark, write("second", other), as_of).collect()
    assert {tuple(r)[:3]: r.predicted_price for r in again} == {tuple(r)[:3]: r.predicted_price for r in got}
    nothing = price_jobs.price_forecast(spark, f"{tmp_path}/first", dt.datetime(2020, 1, 1)).collect()
    assert nothing and all(r.predicted_price is None for r in nothing)
