"""Web archives (WARC): write pages with de-duplicated payloads, and read archives back safely.

An archive is read in parallel by cutting it at each record magic. Since payloads may hold the
magic too, every cut is only a candidate record. Its header tells where its successor starts, and
following these pointers from the start of the file keeps the real records.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.graph import cut

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
MIN_SHARED_BYTES = 100
FILE_RECORDS = 20_000  # one task reads a compressed file
_DATE = "1970-01-01T00:00:00Z"


def write_archive(pages: DataFrame, folder: str, date: str = _DATE) -> None:
    """Write one record per page into new archive files in ``folder``, each a gzip stream.

    Reads ``page_id`` (unique), ``url`` and ``html``; a null html is an empty payload. Of equal
    payloads of at least MIN_SHARED_BYTES bytes, the page with the smallest id is stored as a
    response and the others as revisits that refer to it.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    shared = pages.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    marked = pages.join(shared.select("digest", "first"), "digest", "left")
    again = (F.col("size") >= MIN_SHARED_BYTES) & (F.col("first") < F.col("page_id"))

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))

    def line(key: str, value: Column) -> Column:
        return F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))

    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(again, line("WARC-Refers-To", name("first"))).otherwise(""),
        line("Content-Length", F.when(again, 0).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"),
        F.when(again, "").otherwise(F.col("html")),
    )
    marked.select(record.alias("value")).write.option("lineSep", GAP).option("maxRecordsPerFile", FILE_RECORDS).text(folder, compression="gzip")


def _reached(candidates: DataFrame) -> DataFrame:
    """Where the chain of records enters each run of candidates: ``file``, ``run``, ``entry``.

    A run is a stretch of candidates that each end where the next one starts, so whoever enters it
    follows it to its end. Runs are the nodes of the pointer jumping; its rounds grow with the
    logarithm of their number.
    """
    ends = candidates.where("last").select("file", "run", F.col("next").alias("at"))
    landing = ends.join(candidates.select("file", "at", F.col("run").alias("to")), ["file", "at"], "left")
    jumps = cut(landing.select("file", "run", "to", F.col("at").alias("entry")))
    reached = candidates.groupBy("file").agg(F.min("at").alias("entry"), F.min_by("run", "at").alias("run")).select("file", "run", "entry")
    reached, known = cut(reached), -1
    step = jumps.where("to is not null").select("file", "run", "to")
    while (now := reached.count()) > known:
        known = now
        more = reached.select("file", "run").join(step, ["file", "run"]).select("file", F.col("to").alias("run"))
        found = reached.select("file", "run").union(more).distinct()
        far = step.join(step.select("file", F.col("run").alias("to"), F.col("to").alias("far")), ["file", "to"])
        step = cut(far.select("file", "run", F.col("far").alias("to")))
        reached = cut(found)
    first = candidates.groupBy("file").agg(F.min_by("run", "at").alias("run"), F.min("at").alias("entry"))
    entered = jumps.where("to is not null").join(reached, ["file", "run"], "left_semi").select("file", F.col("to").alias("run"), "entry")
    return first.union(entered)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts with their place ``i`` in their file; a task reads each of its files from start to end."""
    file, n = None, 0
    for batch in batches:
        places = []
        for name in batch.column(0).to_pylist():
            file, n = name, n + 1 if name == file else 0
            places.append(n)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], names=["file", "block", "value", "i"])


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    """What stands between two record magics: ``file``, ``block``, ``value``, and ``i`` for their order.

    Every read gives the same numbers, whatever the number of cores: a compressed file is read by one
    task, in which parts are counted from the start of the file. Plain files may be split anew for
    each read, so if there are any, the parts are stored once.
    """
    raw = spark.read.option("lineSep", MAGIC).text(folder)
    parts = raw.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    if all(name.endswith(".gz") for name in raw.inputFiles()):
        return parts.mapInArrow(_numbered, "file string, block bigint, value string, i bigint")
    return cut(parts.withColumn("i", F.monotonically_increasing_id()))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the archives in ``folder``, plain or compressed, without false ones from inside payloads.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (BINARY),
    ``payload_bytes`` and ``payload_digest`` (SHA-256 in hex, computed from what was read). Those of
    a revisit describe its own, empty payload. Archives without records give no rows.
    """
    raw_parts = _parts(spark, folder)
    head = F.substring_index("value", GAP, 1)
    start = F.octet_length(head) + len(GAP)

    def field(key: str, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(F.concat(F.lit("\r\n"), head), rf"\r\n{key}: {pattern}", 1), F.lit(""))

    size = field("Content-Length", r"(\d+)").cast("bigint")
    body = F.col("value").cast("binary")
    whole = F.octet_length("value") == start + size + len(GAP)
    parts = raw_parts.select(
        "file", "block", "i", "value", F.octet_length("value").cast("bigint").alias("n"), start.cast("bigint").alias("start"), size.alias("size"),
        whole.alias("whole"),
        F.when(whole, F.sha2(F.substring(body, start + 1, size.cast("int")), 256)).alias("digest"),
        field("WARC-Type", r"([^\r]*)").alias("record_type"),
        field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("bigint").alias("page_id"),
        field("WARC-Target-URI", r"([^\r]*)").alias("url"),
        field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("bigint").alias("refers_to"),
    )
    order = Window.partitionBy("file").orderBy("block", "i")
    before = F.sum(F.col("n") + len(MAGIC)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    # Text before a file's first magic is no candidate.
    placed = parts.withColumn("at", before).where("at is not null").withColumn("next", F.col("at") + F.col("start") + F.col("size") + len(GAP) + len(MAGIC))
    by_place = Window.partitionBy("file").orderBy("at")
    linked = placed.withColumn("last", F.coalesce(F.lead("at").over(by_place) != F.col("next"), F.lit(True)))
    runs = linked.drop("value").withColumn("run", F.coalesce(F.sum(F.col("last").cast("int")).over(by_place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    entries = _reached(cut(runs.select("file", "at", "next", "last", "run")))
    joined = runs.join(entries, ["file", "run"], "left").withColumn("real", F.coalesce(F.col("at") >= F.col("entry"), F.lit(False)))
    # What follows a real record up to the next one belongs to its payload.
    owned = joined.withColumn("owner", F.last(F.when(F.col("real"), F.struct("at", "whole")), ignorenulls=True).over(by_place))
    facts = ["page_id", "url", "record_type", "refers_to"]
    # Only payloads that were cut in pieces have to be put together again. The pieces' texts are fetched by their numbers.
    texts = raw_parts.select("file", "i", "value")
    cuts = cut(owned.where("not owner.whole").select("file", "i", "at", F.col("owner.at").alias("owner"), "start", "size", *facts))
    pieces = texts.join(cuts, ["file", "i"]).groupBy("file", "owner").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]), MAGIC).alias("value"),
        *[F.min_by(c, "at").alias(c) for c in [*facts, "start", "size"]],
    )
    payload = F.substring(body, F.col("start").cast("int") + 1, F.col("size").cast("int"))
    single = texts.join(owned.where("real and whole").select("file", "i", "start", "size", "digest", *facts), ["file", "i"])
    return single.select(*facts, payload.alias("payload"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest")).union(
        pieces.select(*facts, payload.alias("payload"), F.col("size").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"))
    )


def stored_payloads(records: DataFrame) -> DataFrame:
    """Each page with size and check sum of its full payload; a revisit takes those of the record it refers to."""
    facts = records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    own = facts.where("record_type = 'response'")
    referred = own.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    again = facts.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(referred, "refers_to", "left")
    return own.unionByName(again)
