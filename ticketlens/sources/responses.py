"""Parsing landed search responses into typed rows, with every failure reported.

Each body is parsed once, by a real XML parser on batches of rows. A body that is not well-formed
is rejected whole; a well-formed body's documents are exploded with their position, and each
document is either a typed row or a reject with a reason. News pages are HTML, not XML, so their
hit count is read with regular expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ticketlens.functions import columns as C
from ticketlens.operators.joins import BROADCAST_ROWS
from ticketlens.operators.partitions import dealt_by

# A document: the text of the first element of each "tag:name", and the <str> texts of the first <arr> of each name.
DOCS_TYPE = "array<struct<texts: map<string, string>, lists: map<string, array<string>>>>"

# Listing document elements: (tag, name attribute, output column).
LISTING_ELEMENTS = [
    ("float", "curr_price", "price"),
    ("str", "section", "section"),
    ("str", "seats", "seats"),
    ("str", "zonedesc", "zone"),
    ("str", "row_desc", "row"),
]

# Game document elements that must be present.
GAME_ELEMENTS = [("str", "event_id"), ("date", "event_date"), ("str", "description")]

# Class attribute, exactly, of the news page element that holds the hit count.
RESULTS_HEADER_CLASS = "mod-paginator mod-results mod-results-header"

REASON_FAILED = "failed_fetch"
REASON_MALFORMED = "malformed_body"
REASON_INCOMPLETE = "incomplete_document"
REASON_NO_COUNT = "no_count"


def has_element(doc: Column, tag: str, name: str) -> Column:
    """The document has at least one <tag name="name"> element (an empty one counts)."""
    return F.map_contains_key(doc["texts"], f"{tag}:{name}")


def element_text(doc: Column, tag: str, name: str) -> Column:
    """Whole text of the first <tag name="name"> element, inner markup left out; NULL when absent."""
    return F.try_element_at(doc["texts"], F.lit(f"{tag}:{name}"))


def _local(element: ElementTree.Element) -> str:
    """The element's tag without its namespace."""
    return element.tag.rpartition("}")[2]


def read_documents(body: str) -> list[tuple[dict[str, str], dict[str, list[str]]]] | None:
    """All <doc> elements of a body, at any depth, as (texts, lists); None if it is not well-formed XML."""
    try:
        root = ElementTree.fromstring(body)
    except ElementTree.ParseError:
        return None
    found = []
    for doc in root.iter():
        if _local(doc) == "doc":
            texts, lists = {}, {}
            for element in doc.iter():
                name = element.get("name")
                if name is None:
                    continue
                tag = _local(element)
                if tag == "arr" and name not in lists:
                    lists[name] = ["".join(item.itertext()) for item in element if _local(item) == "str"]
                if f"{tag}:{name}" not in texts:
                    texts[f"{tag}:{name}"] = "".join(element.itertext())
            found.append((texts, lists))
    return found


def _arrow_documents(bodies: list[str | None]) -> pa.Array:
    """The documents of each body as an Arrow array of DOCS_TYPE; null for a missing or malformed body."""
    ends, text_ends, list_ends, item_ends = [], [0], [0], [0]
    keys, values, names, items = [], [], [], []
    for body in bodies:
        docs = None if body is None else read_documents(body)
        ends.append(None if docs is None else len(text_ends) - 1)
        for texts, lists in docs or ():
            keys.extend(texts)
            values.extend(texts.values())
            text_ends.append(len(keys))
            for name, own in lists.items():
                names.append(name)
                items.extend(own)
                item_ends.append(len(items))
            list_ends.append(len(names))
    ends.append(len(text_ends) - 1)
    text, number = pa.string(), pa.int32()
    lists = pa.ListArray.from_arrays(pa.array(item_ends, number), pa.array(items, text))
    docs = pa.StructArray.from_arrays(
        [
            pa.MapArray.from_arrays(pa.array(text_ends, number), pa.array(keys, text), pa.array(values, text)),
            pa.MapArray.from_arrays(pa.array(list_ends, number), pa.array(names, text), lists),
        ],
        names=["texts", "lists"],
    )
    return pa.ListArray.from_arrays(pa.array(ends, number), docs)


def parse_bodies(responses: DataFrame) -> DataFrame:
    """``responses`` with their documents in a column ``docs`` instead of ``body``.

    ``docs`` is NULL for a missing or malformed body, and empty for a well-formed one without documents.
    """
    columns = [c for c in responses.columns if c != "body"]
    schema = responses.select(*columns).schema.add("docs", DataType.fromDDL(DOCS_TYPE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], _arrow_documents(part.column(part.num_columns - 1).to_pylist())], names=schema.names)

    return responses.select(*columns, "body").mapInArrow(run, schema)


def unique_responses(responses: DataFrame, kind: str | None = None) -> DataFrame:
    """Responses (of one kind), a repeated response_id once; repeats are exact copies.

    The repeated ids are found first, without any body. When they are few, only their rows are
    shuffled to drop the copies, and all other bodies stay where they are read.
    """
    if kind is not None:
        responses = responses.where(F.col("kind") == kind)
    repeated = responses.groupBy("response_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("response_id")
    n = repeated.limit(BROADCAST_ROWS + 1).count()
    if n == 0:
        return responses
    if n > BROADCAST_ROWS:
        return responses.dropDuplicates(["response_id"])
    repeated = F.broadcast(repeated)
    copies = responses.join(repeated, "response_id", "left_semi").dropDuplicates(["response_id"])
    return responses.join(repeated, "response_id", "left_anti").unionByName(copies)


def parsed_responses(responses: DataFrame, kind: str, tasks: int | None = None) -> DataFrame:
    """Distinct responses of one kind with their parsed body: failure reason, or the documents.

    With ``tasks``, responses are first dealt out evenly to as many: those of a short period often lie in
    a few files, whose tasks would parse them all. Otherwise they are parsed where they are read.
    """
    columns = ["response_id", "kind", "event_id", "genre_id", "team", "fetched_at"]
    unique = unique_responses(responses, kind).select(*columns, F.col("body").isNull().alias("_failed"), "body")
    if tasks is not None:
        unique = dealt_by(unique, "response_id", tasks=tasks)
    failure = F.when(F.col("_failed"), REASON_FAILED).when(F.col("docs").isNull(), REASON_MALFORMED)
    return parse_bodies(unique).select(*columns, failure.alias("failure"), "docs")


def listing_complete(doc: Column) -> Column:
    """A listing document has all five listing elements (empty ones count)."""
    cond = F.lit(True)
    for tag, name, _ in LISTING_ELEMENTS:
        cond = cond & has_element(doc, tag, name)
    return cond


def listing_rows(parsed: DataFrame) -> DataFrame:
    """Typed listing rows of well-formed responses: one per complete document.

    row_index is the position among the response's complete documents.
    """
    complete = parsed.where(F.col("failure").isNull()).select(
        "response_id", "event_id", "fetched_at",
        F.posexplode(F.filter("docs", listing_complete)).alias("row_index", "d"),
    )
    fields = {out: element_text(F.col("d"), tag, name) for tag, name, out in LISTING_ELEMENTS}
    return complete.select(
        "response_id",
        "event_id",
        F.col("fetched_at").alias("query_time"),
        F.col("row_index").cast("bigint").alias("row_index"),
        C.parse_price(fields["price"]).alias("price"),
        C.truncate_field(fields["section"]).alias("section"),
        C.truncate_field(fields["seats"]).alias("seats"),
        C.truncate_field(fields["zone"]).alias("zone"),
        C.truncate_field(fields["row"]).alias("row"),
    )


def _rejects(parsed: DataFrame, complete) -> DataFrame:
    """Failed responses (doc_position NULL) and documents that are not ``complete``, in one pass."""
    failed = F.array(F.struct(F.lit(None).cast("bigint").alias("doc_position"), F.col("failure").alias("reason")))
    checked = F.transform(
        "docs",
        lambda d, i: F.struct(F.when(~complete(d), i).cast("bigint").alias("doc_position"), F.lit(REASON_INCOMPLETE).alias("reason")),
    )
    found = F.when(F.col("failure").isNotNull(), failed).otherwise(F.filter(checked, lambda x: x["doc_position"].isNotNull()))
    return parsed.select("response_id", "event_id", F.explode(found).alias("r")).select(
        "response_id", "r.doc_position", "event_id", "r.reason"
    )


def listing_rejects(parsed: DataFrame) -> DataFrame:
    """Failed fetches and malformed bodies (doc_position NULL) and incomplete documents."""
    return _rejects(parsed, listing_complete)


def game_complete(doc: Column) -> Column:
    """A game document has an id of ASCII digits, a date and a description."""
    cond = F.lit(True)
    for tag, name in GAME_ELEMENTS:
        cond = cond & has_element(doc, tag, name)
    return cond & F.coalesce(element_text(doc, "str", "event_id").rlike(r"^[0-9]+\z"), F.lit(False))


def _genre_ids(doc: Column) -> Column:
    return F.transform(F.try_element_at(doc["lists"], F.lit("ancestorGenreIds")), lambda s: s.try_cast("bigint"))


def game_rows(parsed: DataFrame) -> DataFrame:
    """One typed row per complete game document of well-formed catalog responses."""
    docs = parsed.where(F.col("failure").isNull()).select(
        "response_id", "fetched_at", F.posexplode("docs").alias("doc_position", "d")
    )
    d = F.col("d")
    return docs.where(game_complete(d)).select(
        "response_id",
        F.col("doc_position").cast("bigint").alias("doc_position"),
        "fetched_at",
        element_text(d, "str", "event_id").try_cast("bigint").alias("event_id"),
        F.regexp_replace(element_text(d, "date", "event_date"), "Z$", "").try_cast("timestamp_ntz").alias("event_date"),
        C.truncate_field(element_text(d, "str", "description")).alias("description"),
        _genre_ids(d).alias("ancestor_genre_ids"),
    )


def game_rejects(parsed: DataFrame) -> DataFrame:
    """Failed or malformed catalog responses and incomplete game documents."""
    return _rejects(parsed, game_complete).drop("event_id")


def results_header_count(body: Column) -> Column:
    """Hit count of a news page: the leading digits token of the first results header div.

    Scripts and comments are removed first (they hold decoy copies); the div ends where
    its own closing tag stands, and inner tags are stripped from its text. The class value
    must be exactly the given text, in either kind of quotes. No such div, or a first token
    that is not all ASCII digits ('1,234'), gives NULL.
    """
    visible = F.regexp_replace(body, r"(?is)<script\b.*?(</script\s*>|$)|<!--.*?(-->|$)", "")
    name = f"(?-i:{RESULTS_HEADER_CLASS})"
    opening = rf"""(?is)<div\s(?:[^>]*?\s)?class\s*=\s*(?:"{name}"|'{name}')[^>]*>"""
    pieces = F.split(F.regexp_extract(visible, opening + "(.*)$", 1), r"(?i)(?=</?div\b)")

    def inside(state: Column, piece: Column) -> Column:
        step = F.when(piece.rlike(r"(?i)^</div\b"), -1).when(piece.rlike(r"(?i)^<div\b"), 1).otherwise(0)
        depth = F.when(state["depth"] > 0, state["depth"] + step).otherwise(0)
        return F.struct(depth.alias("depth"), F.when(depth > 0, F.concat(state["text"], piece)).otherwise(state["text"]).alias("text"))

    div = F.aggregate(pieces, F.struct(F.lit(1).alias("depth"), F.lit("").alias("text")), inside)["text"]
    text = F.regexp_replace(F.regexp_replace(div, r"<[^>]*>", ""), r"^\s+|\s+$", "")
    token = F.substring_index(text, " ", 1)
    return F.when(visible.rlike(opening) & token.rlike(r"^[0-9]+\z"), token.try_cast("bigint"))


def news_pages(responses: DataFrame) -> DataFrame:
    """Distinct news responses with the hit count read from each page (NULL when unreadable)."""
    return unique_responses(responses, "news").select(
        "response_id", "team", "fetched_at", F.col("body").isNull().alias("_failed"),
        results_header_count(F.col("body")).alias("count"),
    )


def article_count_rows(pages: DataFrame, window_days: int = 10) -> DataFrame:
    """One row per page with a readable count, with its search window ending at the fetch."""
    return (
        pages.where(F.col("count").isNotNull())
        .select(
            "response_id", "team", "count",
            (F.col("fetched_at") - F.make_dt_interval(F.lit(window_days))).alias("begin_time"),
            F.col("fetched_at").alias("end_time"),
        )
    )


def news_rejects(pages: DataFrame) -> DataFrame:
    """Pages that failed to fetch or show no readable count."""
    return (
        pages.where(F.col("count").isNull())
        .select("response_id", "team", F.when(F.col("_failed"), REASON_FAILED).otherwise(REASON_NO_COUNT).alias("reason"))
    )


def fetch_health(responses: DataFrame) -> DataFrame:
    """Per kind and fetch date: responses, failed fetches, unusable bodies, empty results, documents.

    Repeated response ids are dropped before parsing; each response is then
    reduced to a few flags and the flags are counted per kind and date.
    """
    responses = unique_responses(responses)
    xml_kinds = parse_bodies(
        responses.where(F.col("kind").isin("listings", "games")).select("response_id", "kind", "fetched_at", F.col("body").isNull().alias("_failed"), "body")
    )
    docs = F.col("docs")
    well_formed = docs.isNotNull()
    xml_flags = xml_kinds.select(
        "response_id", "kind", F.to_date("fetched_at").alias("fetch_date"),
        F.col("_failed").alias("failed"),
        (~F.col("_failed") & ~well_formed).alias("unusable"),
        F.when(well_formed, F.coalesce(F.size(docs), F.lit(0)) == 0).alias("empty"),
        F.when(well_formed, F.coalesce(F.size(docs), F.lit(0))).alias("documents"),
    )
    news = news_pages(responses).select(
        "response_id", F.lit("news").alias("kind"), F.to_date("fetched_at").alias("fetch_date"),
        F.col("_failed").alias("failed"),
        (~F.col("_failed") & F.col("count").isNull()).alias("unusable"),
        F.lit(None).cast("boolean").alias("empty"),
        F.lit(None).cast("int").alias("documents"),
    )
    flags = xml_flags.unionByName(news)
    is_news = F.col("kind") == "news"
    return flags.groupBy("kind", "fetch_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if("failed").alias("failed"),
        F.count_if("unusable").alias("unusable"),
        F.when(~F.first(is_news), F.count_if("empty")).alias("empty"),
        F.when(~F.first(is_news), F.coalesce(F.sum("documents"), F.lit(0))).cast("bigint").alias("documents"),
    )
