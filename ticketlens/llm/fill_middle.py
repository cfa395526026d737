"""Fill-in-the-middle training texts: cut documents in three and move the parts, and back again.

Both directions move whole batches of bytes at once. A difference array notes where the distance
between a byte's old and new place changes; its running sum is the distance of every byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.words import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
BLOCK_BYTES = 1_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def _shifts(starts: np.ndarray, places: np.ndarray, size: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """New places of the bytes ``0:size``, block by block, as (from, to, places).

    ``starts`` are the ascending first bytes of all pieces that move as one, ``places`` their new ones.
    Pieces without bytes may be among them.
    """
    change = np.diff(places - starts, prepend=0)
    moved = 0
    for low in range(0, size, BLOCK_BYTES):
        high = min(low + BLOCK_BYTES, size)
        a, b = np.searchsorted(starts, (low, high))
        step = np.zeros(high - low, dtype=np.int64)
        np.add.at(step, starts[a:b] - low, change[a:b])
        step[0] += moved
        distance = np.cumsum(step)
        moved = distance[-1]
        yield low, high, np.arange(low, high) + distance


def _unit_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all words, and for each text the number of the first of them."""
    space = _SPACE[data]
    last = ~space
    last[:-1] &= space[1:]
    final = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    last[final] = ~space[final]
    ends = np.flatnonzero(last) + 1
    return ends, np.searchsorted(ends, bounds, side="right")


def _holds_marker(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each text contains one of the three markers."""
    at = np.flatnonzero(data[:-2] == ord("<")) if len(data) > 2 else np.zeros(0, dtype=np.int64)
    at = at[(data[at + 2] == ord(">")) & np.isin(data[at + 1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])]
    text = np.searchsorted(bounds, at, side="right") - 1
    held = np.zeros(len(bounds) - 1, dtype=bool)
    held[text[at + 3 <= bounds[text + 1]]] = True
    return held


def _characters(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Code points in each byte range."""
    first = (data & 0xC0) != 0x80
    return np.array([np.count_nonzero(first[a:b]) for a, b in zip(start.tolist(), end.tolist())], dtype=np.int64)


def _strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Texts that lie back to back in ``data``."""
    ends = np.append(0, np.cumsum(sizes)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)]).cast(pa.string())


def _move(data: np.ndarray, bounds: np.ndarray, draws: list[np.ndarray], rate: int, spm_rate: int) -> list[pa.Array]:
    """Cut and reorder one run of texts."""
    begin, end = bounds[:-1], bounds[1:]
    ends, first = _unit_ends(data, bounds)
    words = np.diff(first)
    spoken = np.where(words > 0, ends[np.maximum(first[1:] - 1, 0)] if len(ends) else 0, begin)
    n = words + (spoken < end)  # white space after the last word is a unit too
    one, two, h3, h4 = draws
    cuts = np.sort(np.stack([one % (n + 1), two % (n + 1)]), axis=0)
    # The end of the first k units: the k-th word's, or the text's for the white space at its end.
    a, b = (
        np.where(k == 0, begin, np.where(k > words, end, ends[np.minimum(first[:-1] + np.maximum(k, 1), len(ends)) - 1] if len(ends) else end))
        for k in cuts
    )
    plain = (begin == end) | _holds_marker(data, bounds) | (h3 % 100 >= rate)
    spm = ~plain & (h4 % 100 < spm_rate)
    psm = ~plain & ~spm
    sizes = end - begin + np.where(plain, 0, 9)
    out_start = np.cumsum(sizes) - sizes
    # Where the three parts of each text go; one marker stands before each part.
    prefix = out_start + np.where(psm, 3, np.where(spm, 6 + end - b, 0))
    middle = np.where(plain, prefix + a - begin, out_start + 9 + (a - begin) + (end - b))
    suffix = np.where(plain, prefix + b - begin, np.where(psm, prefix + a - begin + 3, out_start + 3))
    out = np.empty(int(sizes.sum()), dtype=np.uint8)
    starts, places = (np.stack(x, axis=1).ravel() for x in ((begin, a, b), (prefix, middle, suffix)))
    for low, high, place in _shifts(starts, places, len(data)):
        out[place] = data[low:high]
    for marker, before in ((PREFIX, prefix), (SUFFIX, suffix), (MIDDLE, middle)):
        for k, byte in enumerate(marker):
            out[before[~plain] - 3 + k] = byte
    form = np.where(plain, "plain", np.where(spm, "spm", "psm"))
    return [
        pa.array(n), pa.array(form),
        pa.array(_characters(data, begin, a), mask=plain), pa.array(_characters(data, a, b), mask=plain),
        _strings(out, sizes),
    ]


def draws(doc_id: Column, seed: int = 42) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the document's id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80) -> DataFrame:
    """Rearrange ``rate`` percent of the texts so that a model learns to fill gaps.

    A text's units are its words, each with the white space before it, and the white space at its
    end. Two cuts between units give prefix, middle and suffix. Form ``psm`` is <P>prefix<S>suffix<M>middle;
    ``spm``, used for ``spm_rate`` percent of the rearranged ones, is <S>suffix<P>prefix<M>middle.
    Empty and null texts, and those that contain a marker, stay ``plain``. Cuts and forms depend on
    the seed and doc_id alone, so repeated rows give the same result.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` (null if plain) and ``output``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in slices(batch.column(1)):
                chance = [batch.column(2 + k).to_numpy()[low:high] for k in range(4)]
                made = _move(data, bounds, chance, rate, spm_rate)
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], *made], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    chances = [c.alias(f"h{k}") for k, c in enumerate(draws(F.col("doc_id"), seed))]
    return docs.select("doc_id", "text", *chances).mapInArrow(
        run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    )


def _restore(data: np.ndarray, bounds: np.ndarray, form: np.ndarray) -> pa.Array:
    """Read each text back from its rearranged form; the text's bytes are gathered from there."""
    begin, end = bounds[:-1], bounds[1:]
    moved = np.flatnonzero(form != "plain")
    sizes = end - begin - np.where(form != "plain", 9, 0)
    to = np.cumsum(sizes) - sizes
    source = np.stack([begin, end, end], axis=1)
    target = np.stack([to, to + sizes, to + sizes], axis=1)
    for i in moved.tolist():
        whole = data[begin[i] : end[i]].tobytes()
        # The first part follows its marker at once; the two others are found from there.
        second = whole.index(SUFFIX if form[i] == "psm" else PREFIX, 3)
        third = whole.index(MIDDLE, second + 3)
        one, two, last = (3, second), (second + 3, third), third + 3
        prefix, suffix = (one, two) if form[i] == "psm" else (two, one)
        source[i] = begin[i] + np.array([prefix[0], last, suffix[0]])
        length = prefix[1] - prefix[0]
        target[i] = to[i] + np.array([0, length, length + len(whole) - last])
    out = np.empty(int(sizes.sum()), dtype=np.uint8)
    for low, high, place in _shifts(target.ravel(), source.ravel(), len(out)):
        out[low:high] = data[place]
    return _strings(out, sizes)


def restore(made: DataFrame) -> DataFrame:
    """The original text, in a new column ``text``, from ``output`` and ``form`` alone; other columns stay.

    A null text comes back as an empty one.
    """
    schema = made.drop("text").schema.add("text", "string")
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            form = np.array(batch.column("form").to_pylist(), dtype=object)
            for low, high, data, bounds in slices(batch.column("output")):
                text = _restore(data, bounds, form[low:high])
                yield pa.RecordBatch.from_arrays([*(c[low:high] for c in batch.columns), text], names=names)

    return made.drop("text").mapInArrow(run, schema)


def round_trip(docs: DataFrame) -> DataFrame:
    """Rearrange all texts, restore them, and return check sums of both instead of the texts."""
    made = restore(fill_in_middle(docs))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("restored_sha256"),
    )
