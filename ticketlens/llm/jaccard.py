"""Near-duplicate documents by exact set similarity of their word shingles.

A grouped prefix join. Each document's shingle set is cut into parts by hash, more for larger sets.
If two sets differ in few shingles, then at least one part differs in no more than its share D of them.
A part's shingles are dealt into blocks; a block and its content form one token. At least all but D of
that part's tokens agree, and a prefix of D + 1 tokens under one global order must share a token. The
order puts tokens of many shingles first: a passage that many documents quote rarely fills such a
token, so it does not pair them. Documents with equal sets form one group and are joined once; group
pairs are filtered by size and by a bit sketch of the part, which stays as sharp for long texts as for
short ones, and the pairs left are verified on whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.graph import components, cut, stored
from ticketlens.llm.words import as_long, hash_words, mix, ngram_sets, slices

BLOOM_BITS = 1 << 26
PART_DIFFERENCES = 32  # shingles that a part of two similar sets may differ in, up to twice as many
PART_NAMES = 1 << 12

_SKETCH = ("s0", "s1", "s2", "s3")


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Lower bounds of size classes; similar sets are in one class or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array([*bounds, bounds[-1] * 100 // percent + 1], dtype=np.int64)


def _segment_sums(values: np.ndarray, segment: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(n, dtype=values.dtype)
    if len(values):
        at = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        out[segment[at]] = np.add.reduceat(values, at)
    return out


def _parts(text: np.ndarray, value: np.ndarray, size: np.ndarray, percent: int) -> pa.ListArray:
    """The parts of each text's set with their prefix tokens, for its own size class and the one below."""
    bounds = size_classes(percent, int(size.max(initial=1)))
    own = np.searchsorted(bounds, size, side="right") - 1
    parts, tokens = [], []
    for level in (own, own - 1):
        # The smaller of two similar sets is in this class; they differ in at most this many shingles.
        differ = np.where((size > 0) & (level >= 0), (bounds[level + 1] - 1) * (100 - percent) // percent, 0)
        cuts = np.where(differ > 0, np.maximum(differ // PART_DIFFERENCES, 1), 0)
        most = differ // np.maximum(cuts, 1)  # in the part that differs least
        width = most + 1 + (most + 4) // 4
        blocks = cuts * width
        base = np.cumsum(blocks) - blocks
        use = blocks[text] > 0
        t, v = text[use], value[use]
        block = ((v >> np.uint64(32)) * blocks[t].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        part = (np.cumsum(cuts) - cuts)[t] + block // width[t]
        total = int(blocks.sum())
        content = _segment_sums(mix(v), base[t] + block, total)
        filled = _segment_sums(np.ones(len(v), dtype=np.int64), base[t] + block, total)

        owner = np.repeat(np.arange(len(size)), blocks)
        number = np.arange(total) - base[owner]
        order = np.lexsort((number, -filled, number // width[owner], owner))
        chosen = order[number % width[owner] <= most[owner]]
        place = (level[owner[chosen]].astype(np.uint64) << np.uint64(32)) + number[chosen].astype(np.uint64)
        # The last bits name the part. Should parts share a name, a token meets more sketches, never fewer.
        name = 2 * (number // width[owner]) + level[owner] % 2 & PART_NAMES - 1
        token = mix(content[chosen] + mix(place + np.uint64(1)))
        tokens.append(token & ~np.uint64(PART_NAMES - 1) | name[chosen].astype(np.uint64))

        owner = np.repeat(np.arange(len(size)), cuts)
        number = np.arange(len(owner)) - (np.cumsum(cuts) - cuts)[owner]
        sketch = [_parities(v, part, k, len(owner)) for k in range(len(_SKETCH))]
        parts.append(np.stack([owner, 2 * number + level[owner] % 2 & PART_NAMES - 1, cuts[owner], most[owner] + 1, *sketch]))
    parts = np.concatenate(parts, axis=1)
    tokens = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(parts[3])).astype(np.int32)), pa.array(as_long(np.concatenate(tokens))))
    rows = pa.StructArray.from_arrays([*(pa.array(parts[k]) for k in (1, 2, 4, 5, 6, 7)), tokens], names=["part", "cuts", *_SKETCH, "tokens"])
    ends = np.append(0, np.cumsum(np.bincount(parts[0], minlength=len(size)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), rows.take(pa.array(np.argsort(parts[0], kind="stable"))))


def _parities(value: np.ndarray, part: np.ndarray, k: int, n: int) -> np.ndarray:
    """Word ``k`` of each part's sketch: for each bit, whether an odd number of shingles falls on it."""
    out = np.zeros(n, dtype=np.uint64)
    if len(part):
        bit = np.where(value >> np.uint64(6) & np.uint64(3) == k, np.uint64(1) << (value & np.uint64(63)), np.uint64(0))
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        out[part[first]] = np.bitwise_xor.reduceat(bit, first)
    return as_long(out)


def _signatures(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to, data, bounds in slices(batch.column(1)):
            text, value = ngram_sets(hash_words(data, bounds), size)
            n = to - at
            counts = np.bincount(text, minlength=n)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(at, n),
                    pa.array(counts.astype(np.int64)),
                    pa.array(as_long(_segment_sums(mix(value), text, n))),
                    pa.array(as_long(_segment_sums(mix(value ^ np.uint64(0x5BD1E995)), text, n))),
                    _parts(text, value, counts, percent),
                ],
                names=["id", "n", "d1", "d2", "parts"],
            )


def _needed_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in ``ids``, and few others, without moving the other texts.

    A bit table of fixed size marks the ids. Should it fill up, more texts pass; none is lost.
    """
    spot = F.pmod(F.xxhash64("id"), F.lit(BLOOM_BITS))
    marks = (
        ids.select(spot.alias("h"))
        .groupBy((F.col("h") / 64).cast("long").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(h % 64 as int))")).alias("bits"))
        .toPandas()
    )
    table = np.zeros(BLOOM_BITS // 64, dtype=np.int64)
    table[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h = batch.column(2).to_numpy()
            hit = shared.value[h // 64] >> (h % 64) & 1 == 1
            yield batch.select([0, 1]).filter(pa.array(hit))

    return docs.select("id", "text", spot.alias("h")).mapInArrow(keep, "id bigint, text string")


def _verify(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the distinct candidate ``pairs`` (a, b) whose whole texts are similar enough."""
    pairs = cut(pairs.distinct())
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    texts = _needed_texts(docs, ids)
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("x"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("y"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(len(batch), dtype=bool)
            for i in range(len(batch)):
                sets = []
                for column in (2, 3):
                    for _, _, data, bounds in slices(batch.column(column).slice(i, 1)):
                        sets.append(ngram_sets(hash_words(data, bounds), size)[1])
                both = len(np.intersect1d(*sets, assume_unique=True))
                good[i] = 100 * both >= percent * (len(sets[0]) + len(sets[1]) - both) and both > 0
            yield batch.select([0, 1]).filter(pa.array(good))

    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
    return cut(joined.mapInArrow(check, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    Reads ``doc_id`` (unique BIGINT) and ``text``; other columns are ignored. Words are split at
    space and 0x09-0x0D, and A-Z count as a-z. A document with fewer than ``size`` words has its
    whole word sequence as one shingle. Null, empty and blank texts have none and stay alone.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id that links reach, itself included. Sets are compared by 64-bit shingle hashes.
    """
    docs = docs.select(F.col("doc_id").alias("id"), "text")
    schema = "id bigint, n bigint, d1 bigint, d2 bigint, parts array<struct<part: bigint, cuts: bigint, s0: bigint, s1: bigint, s2: bigint, s3: bigint, tokens: array<bigint>>>"
    signed = stored(docs.mapInArrow(lambda batches: _signatures(batches, size, percent), schema))
    groups = signed.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("id").alias("rep"))
    members = cut(signed.select("id", "n", "d1", "d2").join(groups, ["n", "d1", "d2"], "left").select("id", "n", F.coalesce("rep", "id").alias("rep")))
    reps = members.where("id = rep").select("id")
    # Counting reads ``id`` too, so that it and the join share one shuffle of the tokens.
    parts = signed.select("id", "n", F.inline("parts"))
    tokens = parts.join(reps, "id", "left_semi").select("id", F.explode("tokens").alias("token")).repartition("token")
    shared = tokens.groupBy("token").agg(F.count("id").alias("df")).where("df > 1")
    tokens = cut(tokens.join(shared, "token"))

    # First link each group to the most central one that it shares a token with.
    central = tokens.groupBy("id").agg(F.sum("df").alias("weight"))
    facts = central.join(parts.drop("tokens"), "id")
    part = F.col("token").bitwiseAND(PART_NAMES - 1).alias("part")
    tokens = stored(tokens.select("id", part, "token").join(facts, ["id", "part"]).drop("part"))
    hub = tokens.groupBy("token").agg(F.max(F.struct("weight", "id", "n", *_SKETCH)).alias("hub")).select("token", "hub.*")

    a, b = tokens.alias("a"), hub.alias("b")
    x, y = F.col("a.id"), F.col("b.id")

    def condition():
        apart = F.lit(0)
        for s in _SKETCH:
            apart = apart + F.bit_count(F.col(f"a.{s}").bitwiseXOR(F.col(f"b.{s}")))
        return (
            (F.col("a.token") == F.col("b.token"))
            & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
            & ((100 + percent) * apart * F.col("a.cuts") <= (100 - percent) * (F.col("a.n") + F.col("b.n")))
        )

    links = _verify(docs, a.join(b, condition() & (x != y)).select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")), size, percent)

    # Then compare only groups that share a token and are not connected yet.
    joined = tokens.join(components(links), F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id")).drop("node", "weight")
    open_tokens = joined.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("token")
    rest = cut(joined.join(open_tokens, "token", "left_semi"))
    apart = F.col("a.component") != F.col("b.component")
    pairs = rest.alias("a").join(rest.alias("b"), condition() & apart & (x < y)).select(x.alias("a"), y.alias("b"))
    links = links.union(_verify(docs, pairs, size, percent))

    found = components(links)
    return members.join(found, F.col("rep") == F.col("node"), "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "rep").alias("component_id")
    )
