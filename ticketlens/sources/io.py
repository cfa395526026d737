"""Table I/O beyond plain Parquet: range-split scans, single-file CSV export, clustered layouts.

Relational databases are reached through Spark's JDBC source with the caller's
connection options; nothing here opens a connection by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def range_bounds(lower: int, upper: int, num_partitions: int) -> list[tuple[int | None, int | None]]:
    """Half-open ranges over [lower, upper) in ``num_partitions`` strides; the first range is
    open below and the last open above, so values outside the bounds are still covered."""
    n = max(1, int(num_partitions))
    if upper <= lower or n == 1:
        return [(None, None)]
    stride = (upper - lower) / n
    cuts = [int(lower + stride * i) for i in range(1, n)]
    cuts = sorted(set(c for c in cuts if lower < c < upper))
    edges = [None, *cuts, None]
    return list(zip(edges[:-1], edges[1:]))


def range_predicate(column: str, lo: int | None, hi: int | None, first: bool) -> Column:
    """Predicate for one range; the first range also takes NULLs."""
    c = F.col(column)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c < F.lit(hi))
    return (cond | c.isNull()) if first else cond


def range_split_scan(read, column: str, lower: int, upper: int, num_partitions: int) -> DataFrame:
    """Read a table as ``num_partitions`` range scans on ``column`` (every row exactly once).

    ``read`` returns a fresh DataFrame over the table. Each range's filter is pushed
    to the scan, so on a table clustered by ``column`` each scan reads only its row
    groups. For a JDBC table use ``jdbc_range_scan``, which splits the same way.
    """
    parts = []
    for i, (lo, hi) in enumerate(range_bounds(lower, upper, num_partitions)):
        parts.append(read().where(range_predicate(column, lo, hi, first=(i == 0))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def jdbc_range_scan(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Parallel JDBC read split on a numeric column; rows outside the bounds land in the end ranges."""
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper,
        numPartitions=num_partitions, properties=properties or {},
    )


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> None:
    """Append rows to a JDBC table (created on first use), in batches from every task."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)


def numbered(df: DataFrame, order: list[Column], folder: str) -> DataFrame:
    """``df`` with its zero-based row number under ``order`` in a column ``index``, worked out by many tasks.

    Rows are sorted by range and stored once in ``folder`` (new) with their place in their range. A
    row's number is that place plus the rows of all ranges before. Only the count of each range, as
    many as there are shuffle partitions, reaches the driver.
    """
    place = F.monotonically_increasing_id()
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).select("*", F.spark_partition_id().alias("_range"), place.alias("_place"))
    placed.write.parquet(folder)
    stored = df.sparkSession.read.parquet(folder)
    before, offsets = 0, {}
    for number, n in stored.groupBy("_range").count().orderBy("_range").collect():
        offsets[number], before = before, before + n
    start = F.element_at(F.create_map(*[F.lit(x) for pair in offsets.items() for x in pair]), F.col("_range")) if offsets else F.lit(0)
    # The upper bits of the place hold the range.
    return stored.withColumn("index", (start + F.col("_place").bitwiseAND(2**33 - 1)).cast("bigint")).drop("_range", "_place")


CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def write_single_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` in its current order as one CSV file (one part file) in ``folder``,
    with a header line.

    Fields holding a comma, a quote or a line break are quoted with inner quotes
    doubled; NULL is an empty field. One file means one writing task.
    """
    df.coalesce(1).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(folder)
    return folder


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV written by ``write_single_csv`` with an explicit schema."""
    return (
        spark.read.schema(schema)
        .options(header="true", quote='"', escape='"', multiLine="true",
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
    )


def clustered_by_date(df: DataFrame, date_col: str, sort_col: str, num_partitions: int) -> DataFrame:
    """Rows range-partitioned on (date, sort key) and sorted within each task.

    A date with a huge share of rows is split across tasks by the sort key
    instead of landing in one task; each written file then holds one date's rows
    in ``sort_col`` order.
    """
    return df.repartitionByRange(num_partitions, date_col, sort_col).sortWithinPartitions(date_col, sort_col)
