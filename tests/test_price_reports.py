"""Price reports against rows worked out by hand."""

from datetime import datetime

from ticketlens.operators import prices


def test_venue_price_index(spark):
    games = spark.createDataFrame(
        [(1, "Arena"), (1, "Arena"), (2, "Arena"), (3, None)], "event_id bigint, venue_name string"
    ).selectExpr("event_id", "timestamp_ntz'2026-01-10 20:00:00' AS event_date", "'A at B' AS description", "venue_name")
    stats = spark.createDataFrame(
        # 10.00 x 3 and 30.00 x 1 at the arena five days out: 60 / 4 = 15; a group without prices counts no listing.
        [(1, 5, 10.0, 3), (2, 5, 30.0, 1), (1, 4, None, 0), (3, 5, 7.5, 2), (9, 5, 1.0, 1)],
        "event_id bigint, days_out int, avg_price double, count bigint",
    )
    got = {tuple(r) for r in prices.venue_price_index(stats, games).collect()}
    assert got == {("Arena", 5, 15.0, 4, 2), ("Arena", 4, None, 0, 1), (None, 5, 7.5, 2, 1)}


def test_price_alerts(spark):
    def at(day):
        return datetime(2026, 1, day)

    rows = [
        (1, "Level 101", "100.00", at(1)), (1, "Level 101", "120.00", at(1)),
        (1, "Level 101", "N/A", at(2)),  # no price: this snapshot is skipped
        (1, "Level 101", "80.00", at(3)), (1, "Level 101", "80.00", at(3)),  # a fall of exactly a fifth, stored twice
        (1, "Level 101", "64.01", at(4)),  # just under a fifth
        (2, "Level 101", "10.00", at(4)),
    ]
    listings = spark.createDataFrame(rows, "event_id bigint, section string, price string, query_time timestamp_ntz")
    got = [tuple(r)[:6] for r in prices.price_alerts(listings).collect()]
    assert got == [(1, 101, at(1), at(3), 100.0, 80.0)]
