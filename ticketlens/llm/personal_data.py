"""Personal data in texts: addresses and numbers by their form, and terms that give them away.

A term next to a protected value (an e-mail address, IP address, card or phone number) may reveal
it, as a name does that occurs with one address only. How much it reveals is estimated from the whole
corpus. An unknown value c carries IC(c) = -log2 p(c) bits; a term t gives away PMI(c, t) =
log2(p(c, t) / (p(c) p(t))) of them and leaves IC - PMI = -log2 p(c | t). Terms that leave at most
``MAX_BITS_LEFT`` bits are spans like the values themselves.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ticketlens.llm.graph import cut
from ticketlens.llm.words import Words, as_long, hash_words, slices
from ticketlens.operators.joins import spread_join

KINDS = ("email", "ip", "card", "phone", "term")
TERM = KINDS.index("term")

WINDOW = 8  # terms on each side of a protected value that count as its context
MIN_TOGETHER = 3  # times that a term must stand with a value before it can reveal it
MAX_BITS_LEFT = 1.0

# Fixed size of the bit table that tells tasks which terms may be revealing: 512 KB.
FILTER_BITS = 2**22

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
# Everything in ASCII but letters and digits separates terms.
_SEPARATE = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8)


class Span(NamedTuple):
    """Code points ``start:end`` of a text hold a value of a kind (a position in KINDS)."""

    start: int
    kind: int
    end: int


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def protected_values(text: str) -> Iterator[tuple[Span, str]]:
    """E-mail addresses, IP addresses, card numbers and phone numbers, each with its value in plain form.

    Matches of one kind do not overlap. The patterns take time in proportion to the text, whatever it holds.
    """
    last = 0
    for match in _AT_DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < match.start():
            last = match.end()
            yield Span(start, 0, last), text[start:last].lower()
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) < 4 and int(part) < 256 for part in parts):
            yield Span(match.start(), 1, match.end()), ".".join(parts)
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = _NOT_DIGITS.sub("", match[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                yield Span(match.start(), kind, match.end()), digits


def _to_bytes(text: str, places: list[int]) -> dict[int, int]:
    """UTF-8 offset of each code point offset; one pass over the text."""
    found, at, size = {}, 0, 0
    for place in sorted(set(places)):
        size += len(text[at:place].encode())
        found[place], at = size, place
    return found


class Read(NamedTuple):
    """A run of texts: rows ``low:high`` of a batch, their protected values, and all other terms."""

    low: int
    high: int
    values: list[tuple[int, Span, int, int, str]]  # row, span, its first byte, the byte after it, value
    terms: Words
    bounds: np.ndarray  # text k is the bytes bounds[k]:bounds[k + 1]
    letters: np.ndarray  # whether a byte begins a code point


def _read(texts: pa.Array) -> Iterator[Read]:
    for low, high, data, bounds in slices(texts):
        letters = (data & 0xC0) != 0x80
        values, data = [], _SEPARATE[data]
        for row in range(high - low):
            text = texts[low + row].as_py() or ""
            own = list(protected_values(text))
            place = _to_bytes(text, [p for span, _ in own for p in (span.start, span.end)]) if own else {}
            for span, value in own:
                start, end = int(bounds[row]) + place[span.start], int(bounds[row]) + place[span.end]
                data[start:end] = 32
                values.append((row, span, start, end, value))
        yield Read(low, high, values, hash_words(data, bounds), bounds, letters)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs at all (value 0), and in which context next to which value."""
    for batch in batches:
        for _, _, values, terms, *_ in _read(batch.column(0)):
            together = {}
            for row, span, start, end, value in values:
                name = int.from_bytes(blake2b(f"{span.kind}:{value}".encode(), digest_size=8).digest(), "little") | 1
                first, last = terms.first[row], terms.first[row + 1]
                before, after = (int(first + bisect_left(terms.start[first:last], place)) for place in (start, end))
                # The words right beside a value tell its places apart; those of a copied text are the same.
                beside = int(terms.hashes[max(first, before - 2) : min(last, after + 2)].sum())
                for k in range(max(first, before - WINDOW), min(last, after + WINDOW)):
                    together[name, k] = (terms.hashes[k], name, beside, 1)
            term, n = np.unique(terms.hashes, return_counts=True)
            pairs = np.array(list(together.values()), dtype=np.uint64).reshape(-1, 4)
            nothing = np.zeros(len(term), dtype=np.uint64)
            columns = zip((term, nothing, nothing, n.astype(np.uint64)), pairs.T, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(as_long(np.concatenate(c))) for c in columns], names=["term", "value", "context", "n"])


def revealing_terms(docs: DataFrame) -> DataFrame:
    """Hashes, in a column ``term``, of the terms that reveal a protected value.

    Such a term stands next to one value in at least MIN_TOGETHER places and in a share of all its
    own places that leaves at most MAX_BITS_LEFT bits unknown. Copies of one text are no evidence: no
    more than half of the shared places may have the same neighbouring words.
    """
    counts = cut(docs.select("text").mapInArrow(_count_terms, "term bigint, value bigint, context bigint, n bigint"))
    contexts = counts.where("value <> 0").groupBy("term", "value", "context").agg(F.sum("n").alias("n"))
    pairs = contexts.groupBy("term", "value").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
    pairs = pairs.where((F.col("n") >= MIN_TOGETHER) & (2 * F.col("most") <= F.col("n"))).groupBy("term").agg(F.max("n").alias("n"))
    totals = counts.where("value = 0").groupBy("term").agg(F.sum("n").alias("total"))
    return pairs.join(totals, "term").where(-F.log2(F.col("n") / F.col("total")) <= MAX_BITS_LEFT).select("term")


def _filter(terms: DataFrame) -> np.ndarray:
    """A table of FILTER_BITS bits, with one set for each term's hash."""
    bit = F.pmod("term", F.lit(FILTER_BITS))
    words = terms.select((bit / 64).cast("int").alias("word"), F.expr(f"shiftleft(1L, cast(pmod(term, {FILTER_BITS}) % 64 as int))").alias("bits"))
    table = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    for word, bits in words.groupBy("word").agg(F.bit_or("bits")).collect():
        table[word] = bits
    return table.view(np.uint64)


def _suspects(read: Read, table: np.ndarray) -> list[list[dict]]:
    """For each text, the terms whose bit is set, with their places in code points."""
    terms = read.terms
    bit = terms.hashes % np.uint64(FILTER_BITS)
    hits = np.flatnonzero(table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
    found = [[] for _ in range(read.high - read.low)]
    row, at, place = -1, 0, 0
    rows = np.searchsorted(terms.first, hits, side="right") - 1
    for own, start, end, name in zip(rows.tolist(), terms.start[hits].tolist(), terms.end[hits].tolist(), as_long(terms.hashes[hits]).tolist(), strict=True):
        if own != row:
            row, at, place = own, int(read.bounds[own]), 0
        place += int(np.count_nonzero(read.letters[at:start]))
        length = int(np.count_nonzero(read.letters[start:end]))
        found[row].append({"start": place, "kind": TERM, "end": place + length, "term": name})
        at, place = end, place + length
    return found


def find_spans(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """All personal data of every whole text, as ``spans``: an array of (start, kind, end) in that order.

    ``start`` and ``end`` (exclusive) count code points and ``kind`` is a position in KINDS. The other
    columns are those of ``keep``. Null and empty texts have no spans; repeated rows have equal ones.
    """
    revealing = cut(revealing_terms(docs))
    shared = docs.sparkSession.sparkContext.broadcast(_filter(revealing))
    fields = [("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]
    span_list, suspect_list = pa.list_(pa.struct(fields)), pa.list_(pa.struct([*fields, ("term", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for read in _read(batch.column(0)):
                spans = [[] for _ in range(read.high - read.low)]
                for row, span, *_ in read.values:
                    spans[row].append(span._asdict())
                yield pa.RecordBatch.from_arrays(
                    [*(c[read.low : read.high] for c in batch.columns[1:]), pa.array(spans, span_list), pa.array(_suspects(read, shared.value), suspect_list)],
                    names=[*keep, "spans", "suspects"],
                )

    schema = docs.select(*keep).schema
    one = "start: bigint, kind: int, end: bigint"
    for name, kind in (("spans", f"array<struct<{one}>>"), ("suspects", f"array<struct<{one}, term: bigint>>")):
        schema = schema.add(name, DataType.fromDDL(kind))
    # The row number is stored with the rows, so it stays the same in every later read.
    read = cut(docs.select(F.col("text").alias("_text"), *keep).mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()))
    suspects = read.where(F.size("suspects") > 0)
    sure = spread_join(suspects.select("_row", F.inline("suspects")), revealing, ["term"], "left_semi")
    sure = sure.groupBy("_row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("terms"))
    spans = F.array_sort(F.concat("spans", F.coalesce("terms", F.array().cast(f"array<struct<{one}>>")))).alias("spans")
    plain = read.where(F.size("suspects") == 0).select(*keep, F.array_sort("spans").alias("spans"))
    return plain.union(suspects.join(sure, "_row", "left").select(*keep, spans))


def span_names(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def report(docs: DataFrame) -> DataFrame:
    """Number of protected values of each kind, a check sum of their places, and all ``spans`` as text, for every document."""
    kinds = F.transform("spans", lambda s: s["kind"])
    values = F.filter("spans", lambda s: s["kind"] != TERM)
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return find_spans(docs).select("doc_id", *counts, F.sha2(span_names(values), 256).alias("base_sha256"), span_names(F.col("spans")).alias("spans"))


def _sanitised(text: str, spans: list[dict]) -> str:
    """The text with each value replaced by its kind; a revealing number is generalised, another term removed."""
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            word = text[span["start"] : span["end"]]
            new = f"<{KINDS[span['kind']]}>" if span["kind"] != TERM else word[0] + "0" * (len(word) - 1) if word.isdecimal() and len(word) > 1 else "<removed>"
            out += text[at : span["start"]], new
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` without personal data in ``text``.

    Protected values become ``<email>``, ``<ip>``, ``<card>`` or ``<phone>``. Of terms that reveal one,
    numbers keep only their first digit and length, and others become ``<removed>``. Null texts stay
    null. The texts are stored once in the session's shared folder on the way.
    """
    marked = find_spans(docs.drop("spans", "suspects", "terms"), keep=tuple(c for c in docs.columns if c not in ("spans", "suspects", "terms")))
    schema = marked.drop("spans").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else _sanitised(t, s) for t, s in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in schema.names], names=schema.names)

    return marked.mapInArrow(run, schema)
