"""Quality rules: does a text read like trusted texts, or like the rest of the corpus?

Words and word pairs are hashed into a fixed number of buckets. Trusted texts and the whole corpus
each give a multinomial over them, and a document's score is the mean log-likelihood ratio of its
n-grams. Everything is made of built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 13
MAX_TRUSTED = 20_000
MIN_RATIO = -0.05

_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Maximal runs of characters other than space and 0x09-0x0D; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")


def repeated_words(found: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the text."""

    def covered(windows: Column) -> Column:
        # Sort windows with their places; those equal to a neighbour are repeated.
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(z: Column) -> Column:
            last = F.size(z) - 1
            same = F.filter(
                z, lambda x, i: ((i > 0) & (x["h"] == F.get(z, i - 1)["h"])) | ((i < last) & (x["h"] == F.get(z, i + 1)["h"]))
            )
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        spans = _let(
            _let(placed, places),
            lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.coalesce(F.least(F.get(at, i + 1) - p, F.lit(3)), F.lit(3))), F.lit(0), lambda a, x: a + x
            ),
        )
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), spans).otherwise(0)

    windows = F.transform(F.sequence(F.lit(0), F.size(found) - 3), lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)))
    return F.when(F.size(found) < 4, 0).otherwise(_let(windows, covered))


def _buckets(found: Column) -> Column:
    """Bucket of every word and of every pair of neighbouring words."""
    return F.flatten(
        F.transform(
            found,
            lambda w, i: F.array(
                F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"),
                F.pmod(F.xxhash64(w, F.coalesce(F.get(found, i + 1), F.lit(" "))), F.lit(BUCKETS)).cast("int"),
            ),
        )
    )


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log of each bucket's share in trusted texts over its share in all ``docs``.

    ``trusted`` lists doc_id of trusted documents; at most MAX_TRUSTED of them are used, those with
    the smallest hash. All texts count for the corpus. The result has BUCKETS numbers.
    """
    chosen = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRUSTED)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("trusted", F.lit(1))), "doc_id", "left")
    grams = marked.select(F.coalesce("trusted", F.lit(0)).alias("trusted"), F.explode(_let(words(F.col("text")), _buckets)).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("trusted").alias("t")).toPandas()
    all_, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    all_[counts["bucket"]] = counts["n"]
    good[counts["bucket"]] = counts["t"]
    if not good.any():
        return np.zeros(BUCKETS)
    # Smooth the trusted shares towards the corpus, as if one more n-gram per bucket had been seen.
    share = (all_ + 1) / (all_.sum() + BUCKETS)
    return np.log((good + BUCKETS * share) / (good.sum() + BUCKETS)) - np.log(share)


def judge(docs: DataFrame, trusted: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Measure every whole text and decide whether it stays.

    Keeps the columns of ``docs`` under ``doc`` (a struct, so no name can clash) and adds
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``ratio`` and ``kept``. A text fails the base rules with fewer than 50 words,
    or if over half of them lie in repeated three-word windows; null and empty texts do. Others
    stay if their mean log ratio per n-gram is at least ``min_ratio``. Without trusted texts the
    ratio is 0 and decides nothing.
    """
    table = F.split(F.lit(" ".join(f"{x:.6f}" for x in log_ratios(docs, trusted))), " ").cast("array<double>")
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measures(found: Column) -> Column:
        total = F.aggregate(_buckets(found), F.lit(0.0), lambda a, b: a + F.get(table, b))
        return F.struct(
            F.size(found).cast("bigint").alias("n_words"),
            F.length(F.array_join(found, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            repeated_words(found).cast("bigint").alias("n_repeat_words"),
            F.when(F.size(found) > 0, total / (2 * F.size(found))).otherwise(0.0).alias("ratio"),
        )

    measured = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc")).select("doc", F.inline(F.array(_let(words(text), measures))))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= min_ratio))
