"""Chat formatting: one text per conversation, from differently laid-out tables.

A table's nested field paths are hashed into a fingerprint. Fingerprints select a declarative
mapping that turns prompt, instruction or message layouts into canonical turns. A template marks
the turns, and control strings inside texts are escaped so that the output can be read back.
Everything is made of built-in SQL functions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field paths of each known layout, and SQL for its array of (role, text) turns.
LAYOUTS = {
    "rows": (("conv_id", "role", "text", "turn"), None),
    "messages": (("conv_id", "messages[].content", "messages[].role"), "transform(messages, m -> struct(m.role as role, m.content as text))"),
    "shares": (
        ("conv_id", "conversations[].from", "conversations[].value"),
        "transform(conversations, m -> struct(case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end as role, m.value as text))",
    ),
    "instructions": (
        ("conv_id", "input", "instruction", "output"),
        "array(struct('user' as role, concat_ws('\\n\\n', instruction, nullif(input, '')) as text), struct('assistant' as role, output as text))",
    ),
    "prompts": (("completion", "conv_id", "prompt"), "array(struct('user' as role, prompt as text), struct('assistant' as role, completion as text))"),
}

# Strings that tokenizers of chat models read as control tokens start with one of these.
_OPEN = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_END = "<|end|>\n"


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """Paths of the leaves of a schema; ``[]`` marks the elements of an array."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return [path]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    """Hash of a set of field paths; order and repeats don't matter."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def layout_of(df: DataFrame) -> str:
    """Name of the first layout whose fingerprint equals that of the table's fields of the same paths."""
    paths = field_paths(df.schema)
    for name, (needed, _) in LAYOUTS.items():
        if fingerprint([p for p in paths if p in needed]) == fingerprint(needed):
            return name
    raise ValueError(f"no chat layout fits the fields {sorted(paths)}")


def canonical_turns(df: DataFrame) -> DataFrame:
    """Turns of a table in any known layout: ``conv_id``, ``turn``, ``role``, ``text``; extra columns are ignored."""
    _, mapping = LAYOUTS[layout_of(df)]
    if mapping is None:
        return df.select("conv_id", "turn", "role", "text")
    return df.select("conv_id", F.posexplode(F.expr(mapping)).alias("turn", "m")).select("conv_id", F.col("turn").cast("bigint").alias("turn"), "m.role", "m.text")


def escape(text: Column) -> Column:
    """Put a backslash into control strings; those that have some get one more."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_OPEN}", r"$1$2\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])(\\*)\\{_OPEN}", "$1$2")


def _role_mark(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C")), F.lit("|>\n"))


def format_chats(df: DataFrame) -> DataFrame:
    """Format each conversation of a table in a known layout.

    Returns ``conv_id``, ``formatted`` and ``loss_mask``, an array of (start, length) in code points
    (start from 1) that covers the assistant's texts. Turns are ordered by turn, then role and text;
    null roles and texts count as empty, null turns come first, and repeated rows stay repeated.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = canonical_turns(df).select("conv_id", "turn", role.alias("role"), text.alias("text"), _role_mark(role).alias("mark"), escape(text).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    size = F.length("mark") + F.length("body") + len(_END)
    before = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = turns.select(
        "conv_id",
        F.row_number().over(order).alias("i"),
        F.concat("mark", "body", F.lit(_END)).alias("piece"),
        F.when(F.col("role") == "assistant", F.struct((F.coalesce(before, F.lit(0)) + F.length("mark") + 1).alias("start"), F.length("body").cast("bigint").alias("length"))).alias("loss"),
    )
    pieces = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("i", "piece", "loss"))).alias("pieces"))
    return pieces.select(
        "conv_id",
        F.array_join(F.col("pieces.piece"), "").alias("formatted"),
        F.filter(F.col("pieces.loss"), lambda x: x.isNotNull()).alias("loss_mask"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and trained text of formatted conversations.

    Returns ``conv_id``, ``formatted``, ``turns`` (array of role and text) and ``loss_text``, the
    unescaped text under the loss mask with nothing in between.
    """
    parts = F.filter(F.split("formatted", r"<\|end\|>\n"), lambda x: x != "")
    head = r"(?s)^<\|([^|]*)\|>\n"

    def turn(part: Column) -> Column:
        role = F.replace(F.replace(F.regexp_extract(part, head, 1), F.lit("%7C"), F.lit("|")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), unescape(F.regexp_replace(part, head, "")).alias("text"))

    masked = F.transform("loss_mask", lambda m: unescape(F.substring(F.col("formatted"), m["start"].cast("int"), m["length"].cast("int"))))
    return formatted.select("conv_id", "formatted", F.transform(parts, turn).alias("turns"), F.array_join(masked, "").alias("loss_text"))


def chat_digests(df: DataFrame) -> DataFrame:
    """Format conversations, read them back and return check sums of what was read.

    ``turns_sha256`` covers role, line feed, text and line feed per turn; ``loss_sha256`` covers the
    text under the loss mask.
    """
    rows = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(format_chats(df)).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(rows, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
