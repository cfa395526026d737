"""Joins of a large fact table to a table with at most one row per key, safe under key skew.

A key may hold a large share of all fact rows (one marquee game, one team named
in most articles), and a plain shuffle join sends all rows of that key to one
task. A small side of few rows, counted first, is broadcast as it is, and no fact
row moves. Otherwise every fact row gets a salt from its position (so even exact
copies spread out), the small side is replicated once per salt value, and a
shuffle join runs on (key, salt): each key's rows are split over ``buckets``
tasks. The replicated side is never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
DEFAULT_BUCKETS = 32
BROADCAST_ROWS = 50_000
# For rows of a few numbers and at most one short text, such as games: some 100 MB in each executor.
BROADCAST_SHORT_ROWS = 1_000_000


def _salted(facts: DataFrame, buckets: int) -> DataFrame:
    # Position-based and deterministic for a re-read input, so a retried task salts alike.
    return facts.withColumn(SALT, F.pmod(F.monotonically_increasing_id(), F.lit(buckets)))


def _replicated(small: DataFrame, buckets: int) -> DataFrame:
    return small.withColumn(SALT, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(buckets - 1).cast("bigint"))))


def spread_join(facts: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                buckets: int = DEFAULT_BUCKETS, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``facts.join(small, keys, how)`` with each key's fact rows spread over ``buckets`` tasks.

    ``small`` must hold at most one row per key (a dimension or a distinct key set) and is
    broadcast when it has at most ``broadcast_rows`` rows, which takes a small count job;
    ``how`` is one of inner, left, left_semi, left_anti.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if small.limit(broadcast_rows + 1).count() <= broadcast_rows:
        return facts.join(F.broadcast(small), keys, how)
    if buckets <= 1:
        return facts.join(small, keys, how)
    joined = _salted(facts, buckets).join(_replicated(small, buckets).hint("merge"), [*keys, SALT], how)
    return joined.drop(SALT)
