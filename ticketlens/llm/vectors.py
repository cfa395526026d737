"""Near-duplicate embeddings by a subspace pigeonhole join.

Vectors are scaled to length 1, rotated and split into blocks. If two vectors are within a squared
distance, then some block is within its proportional share of it. Each block is range-joined over a
grid whose cells are as wide as that share allows; pairs found in any block are verified exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.graph import components, cut

BLOCKS = 4
CELL_ROWS = 30_000  # rows per cell that the grid aims at
TILE_ROWS = 20_000  # fuller cells are compared tile by tile
_SLACK = 1e-5  # covers the rounding of distances in single precision


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    """A fixed random rotation; it spreads the length of a vector evenly over the blocks."""
    return np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))[0]


def _blocks(size: int) -> list[slice]:
    ends = [round(size * k / BLOCKS) for k in range(BLOCKS + 1)]
    return [slice(a, b) for a, b in zip(ends, ends[1:], strict=False) if b > a]


def _place(batches: Iterator[pa.RecordBatch], apart: float, grid: int) -> Iterator[pa.RecordBatch]:
    """Each vector at its own grid cell and as a guest at the following neighbour cells, for every block."""
    for batch in batches:
        sizes = np.diff(batch.column(2).offsets.to_numpy())
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            x = batch.column(2).take(pa.array(rows)).flatten().to_numpy().astype(np.float64).reshape(len(rows), size)
            x = x / np.abs(x).max(axis=1, keepdims=True)
            turned = x / np.linalg.norm(x, axis=1, keepdims=True) @ _rotation(int(size))
            part = batch.take(pa.array(rows))
            for number, block in enumerate(_blocks(int(size))):
                axes = min(grid, block.stop - block.start)
                width = math.sqrt(apart * (block.stop - block.start) / size) + _SLACK
                cell = np.floor(turned[:, block][:, :axes] / width).astype(np.int32)
                for step in product((-1, 0, 1), repeat=axes):
                    if step < (0,) * axes:
                        continue
                    key = np.column_stack([np.full(len(rows), size), np.full(len(rows), number), cell + np.array(step, dtype=np.int32)]).astype("<i4")
                    keys = pa.array([k.tobytes() for k in key], pa.binary())
                    guest = pa.array(np.full(len(rows), any(step)))
                    yield pa.RecordBatch.from_arrays([keys, guest, *part.columns], names=["cell", "guest", "id", "copies", "embedding"])


def _compare(table: pa.Table, apart: float, least: float) -> pa.Table:
    """Links between the vectors of one cell: per vector the copies it links to, and a linked smaller one."""
    size, number = np.frombuffer(table["cell"][0].as_py()[:8], dtype="<i4").tolist()
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    ids, guest, tile, copies = (table[c].to_numpy() for c in ("id", "guest", "tile", "copies"))
    x = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    turned = x @ _rotation(size)
    blocks = _blocks(size)
    budget = [apart * (b.stop - b.start) / size + _SLACK for b in blocks]
    own = turned[:, blocks[number]]
    length = (own * own).sum(axis=1)[:, None]
    # One product of these two gives squared distances, less the budget.
    ahead = np.hstack([-2 * own, length - budget[number], np.ones_like(length)]).astype(np.float32)
    behind = np.hstack([own, np.ones_like(length), length]).astype(np.float32)
    count = np.zeros(len(ids), dtype=np.int64)
    label = np.arange(len(ids))
    # Two guests meet in another cell, so at least one side owns the cell.
    owners = [np.flatnonzero((tile == t) & ~guest) for t in (low, high)]
    pairs = [(owners[0], np.flatnonzero(tile == high))]
    if low != high:
        pairs.append((np.flatnonzero((tile == low) & guest), owners[1]))
    found = []
    for left, right, at in [(left, right, at) for left, right in pairs for at in range(0, len(left), 256)]:
        a = left[at : at + 256]
        near = np.flatnonzero(ahead[a] @ behind[right].T <= 0)
        i, j = a[near // max(len(right), 1)], right[near % max(len(right), 1)]
        if low == high:
            # Two owners of one tile show up in both orders.
            keep = guest[j] | (i < j)
            i, j = i[keep], j[keep]
        for k in range(0, len(i), 100_000):
            p, q = i[k : k + 100_000], j[k : k + 100_000]
            good = (x[p] * x[q]).sum(axis=1) >= least
            p, q = p[good], q[good]
            # A pair counts in the first block that is near enough.
            gap = (turned[p] - turned[q]) ** 2
            for earlier in range(number):
                far = gap[:, blocks[earlier]].sum(axis=1) > budget[earlier]
                p, q, gap = p[far], q[far], gap[far]
            np.add.at(count, p, copies[q])
            np.add.at(count, q, copies[p])
            found.append((p, q))
    if found:
        p, q = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
        while (label[p] != label[q]).any():
            least_ = np.minimum(label[p], label[q])
            for side in (p, q):
                np.minimum.at(label, label[side], least_)
                np.minimum.at(label, side, least_)
            label = label[label]
    linked = np.flatnonzero(count)
    return pa.table({"id": ids[linked], "n": count[linked], "to": ids[label[linked]]})


def near_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is at least ``cosine`` (above 0).

    Reads ``vec_id`` (unique BIGINT) and ``embedding``. Vectors that are null, empty or zero, or
    hold null or non-finite components, link with nothing, nor do vectors of different length.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id that links reach) and ``kept`` (the vector is that one).
    Equal vectors are joined once; vectors that differ are all compared if a block brings them near.
    """
    usable = F.forall("embedding", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))) & F.exists("embedding", lambda e: e != 0)
    vectors = cut(embeddings.select(F.col("vec_id").alias("id"), F.when(usable, F.col("embedding")).alias("embedding")))
    groups = cut(vectors.where("embedding is not null").groupBy("embedding").agg(F.min("id").alias("rep"), F.count("*").alias("copies")))
    apart = 2 - 2 * cosine
    grid = max(1, math.ceil(math.log(max(groups.count() / CELL_ROWS, 1), 4)))
    kind = groups.schema["embedding"].dataType.simpleString()
    schema = f"cell binary, guest boolean, id bigint, copies bigint, embedding {kind}"
    placed = groups.select("rep", "copies", "embedding").mapInArrow(lambda batches: _place(batches, apart, grid), schema)
    fill = placed.groupBy("cell").agg(F.count("*").alias("rows"), F.count_if(~F.col("guest")).alias("owners")).where("rows > 1 and owners > 0")
    tiles = F.ceil(F.col("rows") / TILE_ROWS)
    tiled = placed.join(fill.select("cell", tiles.alias("tiles")), "cell").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")))
    paired = tiled.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
    paired = paired.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")).drop("other", "tiles")
    links = cut(paired.groupBy("cell", "low", "high").applyInArrow(lambda table: _compare(table, apart, cosine), "id bigint, n bigint, to bigint"))
    found = components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    summed = links.groupBy("id").agg(F.sum("n").alias("n"))
    facts = groups.join(summed, F.col("rep") == F.col("id"), "left").drop("id").join(found, F.col("rep") == F.col("node"), "left")
    facts = facts.select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "rep").alias("component"))
    return vectors.join(facts, "embedding", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )
