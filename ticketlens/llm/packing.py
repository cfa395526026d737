"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (4096, 8192, 16384, 32768)
GROUP_ROWS = 200_000
SEQUENCE_COST = 64  # what a sequence costs besides its length, in tokens


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items, longest first; returns bin number and offset per item, and capacity per bin.

    An item goes to the open bin with the least room that holds it. Otherwise a bin opens: of the
    permitted sizes, the one that costs least after what the items still to come can fill. At the
    end, each bin shrinks to the smallest permitted size that holds its content.
    """
    order = np.argsort(-lengths, kind="stable")
    left = int(lengths.sum())
    rooms: list[int] = []  # distinct free rooms of open bins, sorted
    by_room: dict[int, list[int]] = {}
    used: list[int] = []
    size: list[int] = []
    place, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    free = 0
    for i in order.tolist():
        need = int(lengths[i])
        left -= need
        at = bisect_left(rooms, need)
        if at < len(rooms):
            room = rooms[at]
            k = by_room[room].pop()
            if not by_room[room]:
                del rooms[at]
            free -= need
        else:
            supply = max(left - free, 0)
            best = min((c for c in capacities if c >= need), key=lambda c: ((c + SEQUENCE_COST - min(c - need, supply)) / (need + min(c - need, supply)), c))
            k, room = len(used), best
            used.append(0)
            size.append(best)
            free += best - need
        place[i], offset[i] = k, used[k]
        used[k] += need
        room -= need
        if room:
            if not by_room.setdefault(room, []):
                insort(rooms, room)
            by_room[room].append(k)
    allowed = np.array(sorted(capacities))
    return place, offset, allowed[np.searchsorted(allowed, used)] if used else np.zeros(0, dtype=np.int64)


def pack(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Pack the bytes of every text, and an end mark each, into sequences of the permitted lengths.

    Lengths are those of a byte-level model: UTF-8 bytes plus one end mark. A text longer than the
    largest capacity is cut into parts; all but its last part fill a sequence alone. Null and empty
    texts are a lone end mark. The rest is dealt by a hash of doc_id into groups of about
    GROUP_ROWS rows, each packed by one task, so tasks stay equal however large the corpus is.

    Returns one row per part: ``doc_id``, ``part`` (from 0), ``start`` (in the text's bytes),
    ``length``, ``sequence`` (id), ``offset`` (in the sequence) and ``capacity``. Reads ``doc_id``
    and ``text`` only.
    """
    largest = max(capacities)
    sized = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"))
    parts = sized.select("doc_id", "size", F.explode(F.sequence(F.lit(0), ((F.col("size") - 1) / largest).cast("int"))).alias("part"))
    parts = parts.select(
        "doc_id", "part", (F.col("part").cast("bigint") * largest).alias("start"), F.least(F.lit(largest), F.col("size") - F.col("part").cast("bigint") * largest).alias("length")
    )
    groups = max(1, -(-sized.count() // GROUP_ROWS))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("part", "ascending")])
        place, offset, size = best_fit(table["length"].to_numpy(), capacities)
        group = table["group"][0].as_py()
        names = pa.array([f"{group}-{k}" for k in place.tolist()])
        return table.select(["doc_id", "part", "start", "length"]).append_column("sequence", names).append_column("offset", pa.array(offset)).append_column("capacity", pa.array(size[place]))

    schema = "doc_id bigint, part int, start bigint, length bigint, sequence string, offset bigint, capacity bigint"
    full = parts.where(F.col("length") == largest).select(
        "*", F.concat_ws("-", F.lit("full"), "doc_id", "part").alias("sequence"), F.lit(0).cast("bigint").alias("offset"), F.lit(largest).cast("bigint").alias("capacity")
    )
    rest = parts.where(F.col("length") < largest).withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    return rest.groupBy("group").applyInArrow(run, schema).union(full)
