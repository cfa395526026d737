"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match of the pattern crosses the point before a lone space between two other characters.
_SAFE_CUT = re.compile(r"(?<=[^\s\x00-\x20\x7f-\xa0]) (?=[^\s\x00-\x20\x7f-\xa0])")

PIECE_CHARS = 50_000


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text where no token can span the cut; a stretch without such a point stays whole."""
    at = 0
    while len(text) - at > size:
        cut = _SAFE_CUT.search(text, at + size)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token ids of every whole text, in a new column ``ids`` (ARRAY<INT>); keeps ``doc_id``.

    Null and empty texts give an empty list. Strings that look like special tokens are ordinary
    text. The driver reads ``rank_file`` (under 1 MB) and sends it to the tasks, so executors
    need no copy of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = []
                for text in part.column(1):
                    own = [encoding.encode_to_numpy(p, disallowed_special=()) for p in pieces(text.as_py() or "")]
                    ids.append(np.concatenate(own).astype(np.int32))
                ends = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))], names=["doc_id", "ids"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Raw bytes of each row's ``ids`` in a new column ``data`` (BINARY), next to doc_id and ids.

    Ids may end inside a character, so the result is bytes and not a string. A null list gives no bytes.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            data = [encoding.decode_bytes(row.values.to_numpy() if row.is_valid else []) for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], names=["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, data binary")


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Check sums of each text's token ids and of the bytes that they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256``, both as lower-case hex.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [hashlib.sha256(row.values.to_numpy().astype("<u4").tobytes()).hexdigest() for row in batch.column(1)]
            counts = [len(row.values) for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(sums), batch.column(2)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    decoded = decode(encode(docs, rank_file), rank_file).select("doc_id", "ids", F.sha2("data", 256).alias("decoded_sha256"))
    return decoded.mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
