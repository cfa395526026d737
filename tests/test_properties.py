"""Queries without an exact SQL statement, checked against brute force or by their laws."""

import datetime as dt
import os
import urllib.parse
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_dir
from ticketlens.operators import prices
from ticketlens.plans import catalog_jobs, incremental_jobs, price_jobs, quality_jobs
from ticketlens.sources.tables import TableSource, TableStore


def _joined_prices(spark, folder):
    src = TableSource(spark, folder)
    games = {g.event_id: g.event_date for g in src.games().collect()}
    groups = defaultdict(list)
    for r in src.listings().collect():
        if r.event_id in games:
            p = brute.price(r.price)
            days = (games[r.event_id].date() - r.query_time.date()).days
            groups[(r.event_id, days)].append(p)
    return groups


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_quantiles_within_rank_bound(spark, sf):
    groups = _joined_prices(spark, data_dir(sf))
    got = price_jobs.section_price_quantiles(spark, data_dir(sf)).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(float(p) for p in groups[(r.event_id, r.days_out)] if p is not None)
        n = len(values)
        assert r["count"] == n
        for q, v in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            if n == 0:
                assert v is None
                continue
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_listing_estimate_within_tolerance(spark, sf):
    src = TableSource(spark, data_dir(sf))
    exact = defaultdict(set)
    rows = Counter()
    for r in src.listings().collect():
        exact[r.event_id].add((r.section, r.row, r.seats))
        rows[r.event_id] += 1
    got = quality_jobs.approx_listing_identities(spark, data_dir(sf)).collect()
    assert {r.event_id for r in got} == set(exact)
    for r in got:
        e = len(exact[r.event_id])
        assert r.listing_rows == rows[r.event_id]
        assert abs(r.distinct_listings - e) <= max(0.05 * e, 1 if e < 20 else 0)


def _closure(genres):
    parent = {g.genre_id: g.genre_parent for g in genres}
    out = {}
    for g in genres:
        chain, seen, nxt = [], {g.genre_id}, g.genre_parent
        while nxt is not None and nxt not in seen:
            chain.append(nxt)
            seen.add(nxt)
            if nxt not in parent:
                break
            nxt = parent[nxt]
        out[g.genre_id] = (chain, len(chain), chain == list(g.ancestor_genre_ids or []))
    return out


def test_genre_closure_matches_pointer_walk(spark):
    genres = TableSource(spark, data_dir("sf0.01")).genres().collect()
    got = {r.genre_id: (r.ancestors, r.depth, r.matches_stored)
           for r in catalog_jobs.genre_ancestor_closure(spark, data_dir("sf0.01")).collect()}
    assert got == _closure(genres)
    assert any(not v[2] for v in got.values())


def test_genre_closure_handles_cycles_and_missing_parents(spark):
    # Made-up genre tree: a cycle (1 <-> 2), a parent missing from the table (3 -> 99), a root (4).
    rows = [(1, "a", False, 2, [2]), (2, "b", False, 1, [1]), (3, "c", True, 99, [99]), (4, "d", False, None, [])]
    df = spark.createDataFrame(rows, "genre_id bigint, description string, leaf boolean, genre_parent bigint, "
                                     "ancestor_genre_ids array<bigint>")
    from ticketlens.operators.catalog import genre_ancestor_closure
    got = {r.genre_id: (r.ancestors, r.depth) for r in genre_ancestor_closure(df).collect()}
    assert got == {1: ([2], 1), 2: ([1], 1), 3: ([99], 1), 4: ([], 0)}


def test_news_requests_encode_names(spark):
    got = catalog_jobs.news_requests(spark, data_dir("sf0.001")).collect()
    for r in got:
        assert r.url.endswith("&searchString=" + urllib.parse.quote_plus(r.team, safe="*") + "&dims=5&dateFilter=GO")
        assert "startDate=3%2F5%2F2026&endDate=3%2F15%2F2026" in r.url
        assert r.begin_time == dt.datetime(2026, 3, 5, 12) and r.end_time == dt.datetime(2026, 3, 15, 12)


def test_incremental_refresh_equals_full_recompute(spark, scratch_dir):
    folder = data_dir("sf0.01")
    store = TableStore(spark, os.path.join(scratch_dir, "inc"))
    got = incremental_jobs.incremental_price_curve_refresh(spark, folder, store=store)
    src = TableSource(spark, folder)
    history = store.read("listing_history")
    both = src.listings().select(
        "event_id", F.col("price"), "query_time", "section"
    ).withColumn("price", prices.C.parse_price("price")).unionByName(
        history.select("event_id", "price", "query_time", "section"))
    expected = prices.price_curve(both, src.games(), price_is_numeric=True)
    cols = expected.columns
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_tiers_by_insert_equal_one_pass_and_overlap(spark, scratch_dir):
    folder = data_dir("sf0.01")
    by_insert = price_jobs.tier_prices_by_insert(spark, folder, store=TableStore(spark, os.path.join(scratch_dir, "a")))
    one_pass = price_jobs.tier_prices(spark, folder, store=TableStore(spark, os.path.join(scratch_dir, "b")))
    assert Counter(map(tuple, by_insert.collect())) == Counter(map(tuple, one_pass.collect()))
    matches = price_jobs.tier_rule_matches(spark, folder)
    overlap = matches.where("section_number = 101").groupBy("event_id", "days_out").agg(
        F.countDistinct("rule_id").alias("k")).where("k > 1")
    assert overlap.count() > 0


def test_golden_statistics(spark):
    # Five listings of one snapshot of one game, with the section texts, prices and times below.
    rows = [(0, 1, "408.25", "Courtside Center 102"), (1, 1, "277.37", "Lower Level Center 102"),
            (2, 1, "234.25", "Upper Level Center 214"), (3, 1, "77.65", "210"),
            (4, 1, "148.26", "Lower Level Baseline 119")]
    when = dt.datetime(2014, 11, 8, 16, 1, 15, 860635)
    listings = spark.createDataFrame(
        [(i, e, p, when, "R", "1", s, "Z") for i, e, p, s in rows],
        "row_index bigint, event_id bigint, price string, query_time timestamp_ntz, row string, seats string, "
        "section string, zone string")
    games = spark.createDataFrame(
        [(1, 0, dt.datetime(2014, 11, 18, 0, 30), "Phoenix Suns at Boston Celtics Tickets", None, 1, None)],
        "event_id bigint, game_index bigint, event_date timestamp_ntz, description string, venue_name string, "
        "genre_parent bigint, ancestor_genre_ids array<bigint>")
    got = {r.section_number: (r.avg_price, r.price_stdev, r.min_price, r.max_price, r["count"], r.days_out)
           for r in prices.price_curve(listings, games).collect()}
    assert got == {102: (342.81, 65.44, 277.37, 408.25, 2, 10), 119: (148.26, 0.0, 148.26, 148.26, 1, 10),
                   210: (77.65, 0.0, 77.65, 77.65, 1, 10), 214: (234.25, 0.0, 234.25, 234.25, 1, 10)}
    cats = {r.section_category: (r.avg_price, r.price_stdev, r.min_price, r.max_price, r["count"])
            for r in prices.category_prices(listings, games).collect()}
    assert cats == {1: (277.96, 106.14, 148.26, 408.25, 3), 2: (155.95, 78.3, 77.65, 234.25, 2)}
    rollup = prices.weighted_price_rollup(prices.price_curve(listings, games)).first()
    assert rollup.total_observations == 5 and abs(rollup.overall_avg_price - 229.156) < 1e-9


@pytest.mark.parametrize("values,mean,sd", [(["1.00", "3.00"], 2.0, 1.0), (["1.00", "1.01"], 1.01, 0.01),
                                            ([None, "N/A"], None, None)])
def test_rounding_edges(spark, values, mean, sd):
    listings = spark.createDataFrame(
        [(i, 1, v, dt.datetime(2026, 1, 1), "r", "s", "Sec 5", "z") for i, v in enumerate(values)],
        "row_index bigint, event_id bigint, price string, query_time timestamp_ntz, row string, seats string, "
        "section string, zone string")
    games = spark.createDataFrame([(1, dt.datetime(2026, 1, 2), "A at B Tickets")],
                                  "event_id bigint, event_date timestamp_ntz, description string")
    r = prices.price_curve(listings, games).first()
    assert (r.avg_price, r.price_stdev) == (mean, sd)
    assert r["count"] == sum(1 for v in values if v not in (None, "N/A"))


def test_nan_becomes_null_when_stored(spark, scratch_dir):
    df = spark.createDataFrame([(1, float("nan")), (2, 1.5)], "k int, v double")
    stored = TableStore(spark, scratch_dir).replace("t", df)
    assert sorted((r.k, r.v) for r in stored.collect()) == [(1, None), (2, 1.5)]


def test_mean_rounding_is_exact_for_large_groups(spark):
    # n = 1,000,001 prices: one at 0.02 and the rest at 0.01, so the mean in cents is
    # 1 + 1/1000001, just above a whole cent and far below the half-cent boundary.
    n = 1_000_001
    partial = spark.createDataFrame(
        [(1, 5, dt.date(2026, 1, 1), n, Decimal(n + 1), Decimal(n + 3), Decimal("0.01"), Decimal("0.02"))],
        "event_id bigint, section_number bigint, query_date date, n bigint, s decimal(28,0), q decimal(38,0), "
        "lo decimal(12,2), hi decimal(12,2)")
    m = 5_000_000
    tie_partial = spark.createDataFrame(
        [(1, 6, dt.date(2026, 1, 1), 2 * m, Decimal(3 * m - 1), Decimal(5 * m - 1), Decimal("0.01"), Decimal("0.02"))],
        partial.schema)
    out = {r.section_number: r.avg_price for r in prices.finish_stats(partial.unionByName(tie_partial)).collect()}
    assert out[5] == 0.01
    # (3m - 1) / 2m = 1.5 - 1/(2m): just under 1.5 cents, so it rounds down to 1 cent.
    assert out[6] == 0.01


def test_incremental_refresh_leaves_untouched_partitions_alone(spark, scratch_dir):
    folder = data_dir("sf0.001")
    store = TableStore(spark, os.path.join(scratch_dir, "inc"))
    src = TableSource(spark, folder)
    incremental_jobs.build_section_tables(store, src.listings(), src.games())

    def files(table):
        root = os.path.join(scratch_dir, "inc", table)
        return {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("query_date=")}

    before = {t: files(t) for t in ("section_prices", "section_price_partials")}
    # New rows on one snapshot date only: the stored listings of one day, seen again.
    day = src.listings().select(F.to_date("query_time").alias("d")).first()["d"]
    new_rows = src.listings().where(F.to_date("query_time") == F.lit(day))
    key = ["event_id", "section_number", "days_out"]
    counts_before = {tuple(r[:3]): r[3] for r in store.read("section_prices")
                     .where(F.col("query_date") == F.lit(day)).select(*key, "count").collect()}
    incremental_jobs.fold_new_rows(store, new_rows, src.games(), price_is_numeric=False)
    touched = f"query_date={day}"
    for table, old in before.items():
        after = files(table)
        assert {d: f for d, f in after.items() if d != touched} == {d: f for d, f in old.items() if d != touched}
        assert after[touched] != old[touched]
    counts_after = {tuple(r[:3]): r[3] for r in store.read("section_prices")
                    .where(F.col("query_date") == F.lit(day)).select(*key, "count").collect()}
    assert counts_before and counts_after == {k: 2 * v for k, v in counts_before.items()}
