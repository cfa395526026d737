"""Product quantisation of vectors: each vector becomes four codebook indexes.

The nearest codebook entry is found by an equal-average search. By Cauchy-Schwarz, the squared
difference of two component sums, over the dimension, is at most their squared distance. So with
entries sorted by sum, the search moves outward from a part's own sum and ends when that bound
strictly exceeds the best distance on both sides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.llm.graph import cut
from ticketlens.operators.joins import spread_join

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

# Parts with close sums are searched together, and entries are compared in runs of this length.
_TOGETHER = 128
_RUN = 32
# Products of components below this size are exact in double precision.
_EXACT = 2**20


def _quantised(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Integer components of the usable vectors, and their rows. Components are held to where squared distances fit 64 bits."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64())
    x = flat.to_numpy(zero_copy_only=False).reshape(len(rows), size)  # null components become NaN
    usable = np.isfinite(x).all(axis=1)
    limit = 2.0 ** int((61 - np.log2(max(size, 1))) / 2)
    return np.clip(np.floor(x[usable] * SCALE), -limit, limit).astype(np.int64), rows[usable]


def nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of ``book`` for each row of ``x``, ties to the lower index, and the squared distance."""
    if not len(x):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    kind = np.float64 if max(np.abs(x).max(initial=0), np.abs(book).max(initial=0)) < _EXACT else np.int64
    dimension = max(x.shape[1], 1)
    by_sum = np.argsort(book.sum(axis=1), kind="stable")
    entries, entry_sums = book[by_sum].astype(kind), book.sum(axis=1)[by_sum]
    squares = (entries * entries).sum(axis=1)
    sums = x.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    index, distance = np.zeros(len(x), dtype=np.int64), np.zeros(len(x), dtype=np.int64)
    for at in range(0, len(x), _TOGETHER):
        rows = order[at : at + _TOGETHER]
        part, total = x[rows].astype(kind), sums[rows]
        own = (part * part).sum(axis=1)
        best, found = np.full(len(rows), np.iinfo(np.int64).max), np.full(len(rows), len(book))

        def compare(low: int, high: int, who: np.ndarray) -> None:
            gaps = (own[who, None] - 2 * (part[who] @ entries[low:high].T) + squares[low:high]).astype(np.int64)
            least = gaps.min(axis=1)
            which = np.where(gaps == least[:, None], by_sum[low:high], len(book)).min(axis=1)
            better = (least < best[who]) | ((least == best[who]) & (which < found[who]))
            best[who[better]], found[who[better]] = least[better], which[better]

        low, high = np.searchsorted(entry_sums, (total[0], total[-1]))
        low, high = max(low - _RUN // 2, 0), min(high + _RUN // 2, len(book))
        compare(low, high, np.arange(len(rows)))
        while low > 0 or high < len(book):
            # A part goes on towards one side while the next entry there could be as near as its best.
            # Sums are compared as doubles; the slack covers their rounding.
            reach = np.sqrt(best.astype(np.float64) * dimension) * (1 + 1e-9) + 1
            down = np.flatnonzero(total - entry_sums[low - 1] <= reach) if low else []
            up = np.flatnonzero(entry_sums[high] - total <= reach) if high < len(book) else []
            if not len(down) and not len(up):
                break
            if len(down):
                compare(max(low - _RUN, 0), low, down)
                low = max(low - _RUN, 0)
            if len(up):
                compare(high, min(high + _RUN, len(book)), up)
                high = min(high + _RUN, len(book))
        index[rows], distance[rows] = found, best
    return index, distance


def _lists(rows: np.ndarray) -> pa.Array:
    """One Arrow list per row."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _parts(x: np.ndarray) -> np.ndarray:
    """Vectors cut into equal parts, as (part, vector, component)."""
    return x.reshape(len(x), PARTS, x.shape[1] // PARTS).transpose(1, 0, 2)


def vector_size(vectors: DataFrame) -> int:
    """The most frequent length of a vector that can be cut into equal parts; the greater of equally frequent ones."""
    size = F.size("embedding")
    sizes = vectors.where((size > 0) & (size % PARTS == 0)).groupBy(size.alias("size")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return first["size"] if first else PARTS


def first_codebooks(vectors: DataFrame, size: int) -> np.ndarray:
    """The parts of the usable vectors with the smallest ids, as (part, entry, component)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = _quantised(batch.column(1), size)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), _lists(x)], names=["vec_id", "x"])

    usable = vectors.select("vec_id", "embedding").mapInArrow(run, "vec_id bigint, x array<bigint>")
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(ENTRIES).collect()
    return _parts(np.array([r["x"] for r in first], dtype=np.int64).reshape(len(first), size))


def _next_codebooks(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Assign all parts, then move each used entry to the rounded-down mean of its parts.

    Tasks send one row of sums per used entry and batch, so what is added up does not grow with the vectors.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    size = PARTS * books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
        for batch in batches:
            x, _ = _quantised(batch.column(0), size)
            for part, values in enumerate(_parts(x)):
                entry, _ = nearest(values, books[part])
                order = np.argsort(entry, kind="stable")
                used, first = np.unique(entry[order], return_index=True)
                if len(used):
                    totals[part, used] += np.add.reduceat(values[order], first, axis=0)
                counts[part] += np.bincount(entry, minlength=books.shape[1])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), _lists(totals[part, entry])],
            names=["part", "entry", "n", "total"],
        )

    sums = vectors.select("embedding").mapInArrow(run, "part bigint, entry bigint, n bigint, total array<bigint>")
    each = [F.sum(F.col("total")[k].cast("decimal(38,0)")).alias(f"s{k}") for k in range(books.shape[2])]
    moved = books.copy()
    for row in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *each).collect():
        moved[row["part"], row["entry"]] = [int(total) // row["n"] for total in row[3:]]
    return moved


def train_codebooks(vectors: DataFrame) -> np.ndarray:
    """Codebooks of ``vectors`` (vec_id, embedding), as (part, entry, component), after ROUNDS rounds over all of them.

    They start from the vectors with the smallest ids. With fewer than ENTRIES usable vectors, there
    are as many entries as vectors; without any, none.
    """
    books = first_codebooks(vectors, vector_size(vectors))
    for _ in range(ROUNDS if books.shape[1] else 0):
        books = _next_codebooks(vectors, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Code of each vector: its parts' indexes, two hexadecimal digits each, and ``error``, the summed squared distances.

    Returns ``vec_id``, ``label``, ``code`` and ``error``. Left out are vectors that are null, hold
    null or non-finite components, or differ in length from those that the codebooks were made of.
    Components are integers of 1/1024, held to a range in which distances fit a BIGINT (beyond
    100,000 for 64 components). Repeated rows get equal codes.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    size = PARTS * books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = _quantised(batch.column(2), size)
            found = [nearest(values, book) for values, book in zip(_parts(x), shared.value, strict=True)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            kept = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [kept.column(0), kept.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(sum(d for _, d in found))],
                names=["vec_id", "label", "code", "error"],
            )

    if not books.shape[1]:
        vectors = vectors.limit(0)
    return vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding").mapInArrow(run, "vec_id bigint, label string, code string, error bigint")


def decode(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """Approximate vectors, in a new column ``embedding`` (ARRAY<FLOAT>), from their codes; other columns stay."""
    shared = codes.sparkSession.sparkContext.broadcast(books)
    schema = codes.drop("embedding").schema.add("embedding", T.ArrayType(T.FloatType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = np.frombuffer(bytes.fromhex("".join(batch.column("code").to_pylist())), dtype=np.uint8).reshape(-1, PARTS)
            x = np.concatenate([book[code[:, k]] for k, book in enumerate(shared.value)], axis=1)
            values = _lists(((x + 0.5) / SCALE).astype(np.float32))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=schema.names)

    return codes.drop("embedding").mapInArrow(run, schema)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame) -> DataFrame:
    """Codes of all vectors by codebooks learned from them, and the summed error of each label.

    Returns ``vec_id``, ``code``, ``error``, ``label_error`` (null labels count as one label) and
    ``codebooks_sha256``.
    """
    books = train_codebooks(vectors)
    codes = cut(encode(vectors, books).select("*", F.coalesce("label", F.lit("")).alias("name"), F.col("label").isNull().alias("nameless")))
    errors = codes.groupBy("name", "nameless").agg(F.sum("error").alias("label_error"))
    return spread_join(codes, errors, ["name", "nameless"]).select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
