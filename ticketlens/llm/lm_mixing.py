"""Language-model scores of texts by logistic mixing of hashed-context bit predictors.

A text is coded whole, as its bytes and an end mark, bit by bit. For each bit, several predictors
look up how often it was 1 after the last bytes of the running text, across word borders. Their
logits are added with weights that a gate picks by how often the longer contexts have been seen,
and a last table corrects the mixed probability by what really followed.

The longest context and the coded byte decide all of a byte's bit probabilities. So the running text
of the training documents is counted as byte n-grams of that length, which loses nothing, and each
distinct n-gram is predicted once and looked up wherever a task meets it again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.graph import stored
from ticketlens.llm.words import as_long, hash_words, slices

ORDERS = (1, 2, 3, 4, 6)  # bytes of context
LONGEST = ORDERS[-1]
GATES = 12
STEPS = 33  # of the correcting table, per gate
# Each predictor's table has 2 ** bits cells, 40 MB in all. All contexts of the corpus are counted; the
# more there are, the more of them share cells.
TABLE_BITS = (16, 19, 20, 22, 22)
BLOCK_BITS = 16  # a table is made in blocks of this size
RUN_BYTES = 250_000  # of texts that a task takes together
CHUNK = 1 << 14  # n-grams that are predicted at once
KEPT_BITS = 21  # a task remembers up to 2 ** KEPT_BITS n-grams
END = 0xFF  # stands before and after each text; UTF-8 never has it
END_HASH = -1
_LEARN = 0.02
_U64 = np.uint64
_NONE = _U64(2**64 - 1)


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An n-gram for each byte and end mark of the texts, and where each text's n-grams begin.

    The coded byte is in bits 48 to 55, the byte before it in bits 40 to 47, and so on.
    """
    n = len(bounds) - 1
    inside = np.ones(len(data) + (n + 1) * LONGEST + 1, dtype=bool)
    inside[: LONGEST + 1] = False
    ends = bounds[1:] + np.arange(n) * LONGEST + LONGEST + 1
    inside[(ends[:, None] + np.arange(LONGEST)).reshape(-1)] = False
    text = np.full(len(inside), END, dtype=np.uint8)
    text[inside] = data
    inside[ends] = True
    last_eight = np.ndarray(len(text) - 7, dtype="<u8", buffer=text, strides=(1,))
    return last_eight[inside[7:]] >> _U64(8), bounds[:-1] + np.arange(n)


class _Memory:
    """A value for each of many n-grams; of those that fall on one place, only one is kept."""

    def __init__(self) -> None:
        self.grams = np.full(1 << KEPT_BITS, _NONE)
        self.values = np.zeros(1 << KEPT_BITS)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each n-gram, and whether it is kept there."""
        places = ((grams * _U64(0x9E3779B97F4A7C15)) >> _U64(64 - KEPT_BITS)).view(np.int64)
        return places, self.grams[places] == grams


def _few_tasks(docs: DataFrame) -> DataFrame:
    """Each task meets the common n-grams anew, so a few tasks per core do less work than many."""
    return docs.coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism)


def _gram_counts(docs: DataFrame) -> DataFrame:
    """How often, ``c``, each n-gram ``g`` occurs in the running texts."""

    def rows(grams: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(grams), 1 << 16):
            g, c = grams[at : at + (1 << 16)], counts[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(as_long(g)), pa.array(c.astype(np.int64))], names=["g", "c"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _Memory()
        for batch in batches:
            for _, _, data, bounds in slices(batch.column(0), RUN_BYTES):
                grams, _ = _grams(data, bounds)
                places, kept = memory.find(grams)
                np.add.at(memory.values, places[kept], 1.0)
                new, counts = np.unique(grams[~kept], return_counts=True)
                places, _ = memory.find(new)
                free = memory.grams[places] == _NONE
                memory.grams[places[free]] = new[free]
                kept = memory.grams[places] == new
                memory.values[places[kept]] += counts[kept]
                yield from rows(new[~kept], counts[~kept])
        full = np.flatnonzero(memory.values)
        yield from rows(memory.grams[full], memory.values[full])

    return _few_tasks(docs).select("text").mapInArrow(run, "g bigint, c bigint").groupBy("g").agg(F.sum("c").alias("c"))


def _vocabulary(docs: DataFrame, held: str) -> DataFrame:
    """Every distinct word: hash ``h`` and its count ``c`` in training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, bounds in slices(batch.column(1)):
                words = hash_words(data, bounds)
                n = to - at
                train = ~batch.column(0).slice(at, n).to_numpy(zero_copy_only=False)
                text = np.repeat(np.arange(n), np.diff(words.first))
                h, inverse = np.unique(words.hashes, return_inverse=True)
                c = np.bincount(inverse, weights=train[text], minlength=len(h)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(as_long(h), END_HASH)), pa.array(np.append(c, train.sum()))], names=["h", "c"])

    parts = docs.select(F.expr(held).alias("held"), "text").mapInArrow(run, "h bigint, c bigint")
    return parts.groupBy("h").agg(F.sum("c").alias("c"))


def _contexts(grams: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of the k-th table that holds each n-gram's context, and a hash of the context."""
    context = (grams & _U64((1 << 48) - 1)) >> _U64(48 - 8 * ORDERS[k])
    block = context % _U64(1_000_003) % _U64(1 << (TABLE_BITS[k] - BLOCK_BITS))
    mixed = (context + _U64(k << 56)) * _U64(0x9E3779B97F4A7C15)
    return block, mixed ^ mixed >> _U64(29)


def _bits(grams: np.ndarray, contexts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """For each bit of the coded bytes: the bit, and its cell for each of the ``contexts``."""
    byte = grams >> _U64(48)
    for k in range(8):
        node = ((_U64(1) << _U64(k)) | (byte >> _U64(8 - k))) * _U64(0xBF58476D1CE4E5B9)
        bit = (byte >> _U64(7 - k) & _U64(1)).astype(np.int64)
        cells = [((block << _U64(BLOCK_BITS)) + ((mixed + node) * _U64(0xD6E8FEB86659FD93) >> _U64(64 - BLOCK_BITS))).view(np.int64) for block, mixed in contexts]
        yield bit, cells


def _all_bits(grams: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """``_bits`` with the cells of all predictors."""
    return _bits(grams, [_contexts(grams, k) for k in range(len(ORDERS))])


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -16, 16)))


def _mixed(tables: list[np.ndarray], weights: np.ndarray, slots: list[np.ndarray], bit: np.ndarray, own: bool) -> tuple[list, np.ndarray, np.ndarray]:
    """Logits of the predictors, their gate and weighted sum; with ``own``, as if the coded byte had been seen once less."""
    logits, seen = [], []
    for table, slot in zip(tables, slots, strict=True):
        pair = table[slot]
        zeros, ones = (pair & np.uint32(0xFFFF)).astype(np.float32), (pair >> np.uint32(16)).astype(np.float32)
        if own:
            zeros, ones = np.maximum(zeros - (1 - bit), 0), np.maximum(ones - bit, 0)
        logits.append(np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05))))
        seen.append(zeros + ones)
    gate = np.minimum(np.log2(seen[3] + 1), 3).astype(np.int64) * 3 + np.minimum(np.log2(seen[4] + 1), 2).astype(np.int64)
    x = sum(weights[:, k].astype(np.float32)[gate] * logit for k, logit in enumerate(logits))
    return logits, gate, x


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts for each predictor's own length of context, with the block that they belong to."""

    def rows(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.concatenate([b.column(0).to_numpy() for b in held]).view(_U64)
        counts = np.concatenate([b.column(1).to_numpy() for b in held])
        for k, order in enumerate(ORDERS):
            short, inverse = np.unique(grams >> _U64(48 - 8 * order), return_inverse=True)
            short <<= _U64(48 - 8 * order)
            summed = np.bincount(inverse, weights=counts, minlength=len(short)).astype(np.int64)
            block, _ = _contexts(short, k)
            order = np.argsort(block, kind="stable")
            own, first = np.unique(block[order], return_index=True)
            # One row for each block: sorted numbers in a row shrink much more than rows of their own.
            packed = [[values[part].tobytes() for part in np.split(order, first[1:])] for values in (short, summed)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(own), k)), pa.array(as_long(own)), *(pa.array(p, pa.binary()) for p in packed)], names=["k", "block", "g", "c"]
            )

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size > 1 << 19:
            yield from rows(held)
            held, size = [], 0
    if held:
        yield from rows(held)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of the blocks in a partition: how often each bit was 0 (lower half of a cell) and 1 (upper half).

    Pairs of counts that don't fit into 16 bits each are scaled down together.
    """
    tables: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for k, number, g, c in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            table = tables.setdefault((k, number), np.zeros(2 << BLOCK_BITS))
            grams, counts = np.frombuffer(g, dtype=_U64), np.frombuffer(c, dtype=np.int64)
            for bit, (cells,) in _bits(grams, [_contexts(grams, k)]):
                np.add.at(table, (cells & (1 << BLOCK_BITS) - 1) * 2 + bit, counts)
    for (k, number), table in tables.items():
        pairs = table.reshape(-1, 2)
        pairs *= np.minimum(1, 0xFFFF / np.maximum(pairs.max(axis=1, keepdims=True), 1))
        cells = np.minimum(np.ceil(pairs), 0xFFFF).astype("<u2").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([number]), pa.array([cells], pa.binary())], names=["k", "block", "cells"])


def _context_counts(counted: DataFrame) -> list[np.ndarray]:
    """How often each bit followed each hashed context, as one table of cells for each predictor.

    The executors add up the counts; only finished blocks, of a fixed size in all, reach the driver.
    """
    short = counted.mapInArrow(_shortened, "k bigint, block bigint, g binary, c binary").repartition("k", "block")
    tables = [np.zeros(1 << bits, dtype="<u4") for bits in TABLE_BITS]
    for k, block, cells in short.mapInArrow(_blocks, "k bigint, block bigint, cells binary").collect():
        tables[k][block << BLOCK_BITS : (block + 1) << BLOCK_BITS] = np.frombuffer(cells, dtype="<u4")
    return tables


def fit(texts: DataFrame) -> tuple[Broadcast, np.ndarray, np.ndarray]:
    """Context tables (sent to the executors once), mixing weights and the correcting table, learned from all running text."""
    counted = stored(_gram_counts(texts))
    shared = texts.sparkSession.sparkContext.broadcast(_context_counts(counted))
    cells = GATES * len(ORDERS)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.full((GATES, len(ORDERS)), 1 / len(ORDERS))
        fixes = np.zeros((2, GATES * STEPS))
        seen = 0
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.slice(at, CHUNK)
                grams, times = part.column(0).to_numpy().view(_U64), part.column(1).to_numpy()
                seen += times.sum()
                for bit, slots in _all_bits(grams):
                    logits, gate, x = _mixed(shared.value, weights, slots, bit, True)
                    wrong = (bit - _squash(x)) * times
                    size = np.maximum(np.bincount(gate, weights=times, minlength=GATES), 50)
                    for k, logit in enumerate(logits):
                        weights[:, k] += _LEARN * np.bincount(gate, weights=wrong * logit, minlength=GATES) / size
                    step = gate * STEPS + np.rint(np.clip(x, -8, 8) * 2).astype(np.int64) + 16
                    fixes += np.bincount(step + bit * GATES * STEPS, weights=times, minlength=2 * GATES * STEPS).reshape(2, -1)
        values = np.concatenate([weights.reshape(-1) * seen, [seen], fixes.reshape(-1)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["i", "v"])

    parts = counted.mapInArrow(weigh, "i bigint, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas().sort_values("i")
    values = parts["v"].to_numpy() if len(parts) else np.zeros(cells + 1 + 2 * GATES * STEPS)
    weights = values[:cells] / values[cells] if values[cells] else np.full(cells, 1 / len(ORDERS))
    return shared, weights.reshape(GATES, len(ORDERS)), values[cells + 1 :].reshape(2, -1)


def _predict(grams: np.ndarray, tables: list[np.ndarray], weights: np.ndarray, fixes: np.ndarray) -> np.ndarray:
    """The log10 probability of each n-gram's coded byte after the bytes before it."""
    middle = np.tile(_squash((np.arange(STEPS) - 16) / 2), GATES)
    fixed = (fixes[1] + 20 * middle) / (fixes.sum(axis=0) + 20)
    total = np.zeros(len(grams))
    for at in range(0, len(grams), CHUNK):
        for bit, slots in _all_bits(grams[at : at + CHUNK]):
            _, gate, x = _mixed(tables, weights, slots, bit, False)
            near = np.clip(x, -8, 8) * 2 + 16
            low = np.minimum(near.astype(np.int64), STEPS - 2)
            part = near - low
            low += gate * STEPS
            p = (_squash(x) + (1 - part) * fixed[low] + part * fixed[low + 1]) / 2
            total[at : at + CHUNK] += np.log10(np.where(bit == 1, p, 1 - p))
    return total


def _coded(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Distinct words per document: doc_id, word hash ``h``, ``tf``; the end mark has its own hash.

    The end mark's row also has ``whole``: the text's ``score``, its log10 probability under a model
    of ``texts``, and its ``n_bytes``.
    """
    shared, weights, fixes = fit(texts)

    def scores(data: np.ndarray, bounds: np.ndarray, memory: _Memory) -> np.ndarray:
        grams, begins = _grams(data, bounds)
        places, kept = memory.find(grams)
        each = memory.values[places]
        new, inverse = np.unique(grams[~kept], return_inverse=True)
        found = _predict(new, shared.value, weights, fixes)
        each[~kept] = found[inverse]
        places, _ = memory.find(new)
        # Of new n-grams on one place, the last one stays, with its own value.
        memory.grams[places] = new
        stays = memory.grams[places] == new
        memory.values[places[stays]] = found[stays]
        return np.add.reduceat(each, begins)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _Memory()
        for batch in batches:
            for at, to, data, bounds in slices(batch.column(1), RUN_BYTES):
                whole = pa.StructArray.from_arrays([pa.array(scores(data, bounds, memory)), pa.array(np.diff(bounds))], names=["score", "n_bytes"])
                words = hash_words(data, bounds)
                n = to - at
                text = np.concatenate([np.repeat(np.arange(n), np.diff(words.first)), np.arange(n)])
                h = np.concatenate([as_long(words.hashes), np.full(n, END_HASH, dtype=np.int64)])
                order = np.lexsort((h, text))
                text, h = text[order], h[order]
                first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (h[1:] != h[:-1])))
                tf = np.diff(np.append(first, len(h)))
                text, h = text[first], h[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, n).take(pa.array(text)),
                        pa.array(h),
                        pa.array(tf.astype(np.int32)),
                        whole.take(pa.array(text, mask=h != END_HASH)),
                    ],
                    names=["doc_id", "h", "tf", "whole"],
                )

    return _few_tasks(docs).select("doc_id", "text").mapInArrow(run, "doc_id bigint, h bigint, tf int, whole struct<score: double, n_bytes: bigint>")


def score_texts(docs: DataFrame, held: str) -> DataFrame:
    """Score every whole text by a model of the texts for which the SQL condition ``held`` is false.

    Reads ``doc_id`` and ``text``; null texts count as empty and consist of the end mark alone.
    Returns per document ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one unigram log10 probability of the tokens),
    ``score`` (log10 probability of the text's bytes and end mark under the mixed model) and
    ``bits_per_byte`` (the same in bits, per byte of text; null for empty texts).
    """
    vocabulary = stored(_vocabulary(docs, held))
    totals = vocabulary.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count_if(F.col("c") > 0).alias("v")).first()
    base = F.log10((F.col("c") + 1) / F.lit(float(totals.n + totals.v + 1)))
    tokens = _coded(docs, docs.where(f"not ({held})")).join(vocabulary, "h")
    summed = tokens.groupBy("doc_id").agg(
        F.sum("tf").alias("n_tokens"),
        F.sum(F.when(F.col("c") > 0, F.col("tf")).otherwise(0)).cast("bigint").alias("n_known"),
        F.sum(F.col("tf") * base).alias("base_score"),
        F.sum("whole.score").alias("score"),
        F.sum("whole.n_bytes").alias("n_bytes"),
    )
    return summed.select(
        "doc_id",
        F.expr(held).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(totals.n).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.expr(f"-score * {math.log2(10)!r} / nullif(n_bytes, 0)").alias("bits_per_byte"),
    )
