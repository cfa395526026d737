"""The salted join returns exactly what a plain join returns."""

from collections import Counter

import pytest

from ticketlens.operators.joins import spread_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("buckets", [1, 4, 32])
@pytest.mark.parametrize("broadcast_rows", [0, 4])
def test_spread_join_equals_plain_join(spark, how, buckets, broadcast_rows):
    # A hot key holding most rows, exact repeated rows, NULL keys and a key without a match.
    facts = [(1, "a")] * 300 + [(1, "b")] * 5 + [(2, "c"), (None, "d"), (None, "d"), (3, "e"), (4, "f")]
    small = [(1, "one"), (2, "two"), (3, "three"), (None, "null")]
    f = spark.createDataFrame(facts, "k int, v string").repartition(5)
    s = spark.createDataFrame(small, "k int, name string")
    got = Counter(map(tuple, spread_join(f, s, ["k"], how, buckets, broadcast_rows).collect()))
    want = Counter(map(tuple, f.join(s, ["k"], how).collect()))
    assert got == want


def test_spread_join_rejects_other_join_types(spark):
    df = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(ValueError):
        spread_join(df, df, ["k"], "full")
