"""Word-level text helpers for whole-word phrase matching at scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlens.functions.columns import normalized_words


def word_array(text: Column | str) -> Column:
    """Normalized words of a text (lower case, split on runs of non-letters/digits)."""
    norm = F.trim(normalized_words(text))
    return F.when(norm == "", F.array().cast("array<string>")).otherwise(F.split(norm, " "))


def ngrams(words: Column, k: int) -> Column:
    """All space-joined runs of ``k`` consecutive words, built from ``k`` shifted slices.

    Each slice is taken once per row, so the cost is linear in the number of words.
    """
    count = F.greatest(F.size(words) - F.lit(k - 1), F.lit(0))
    grams = F.slice(words, 1, count)
    for j in range(2, k + 1):
        grams = F.zip_with(grams, F.slice(words, j, count), lambda a, b: F.concat(a, F.lit(" "), b))
    return grams


def ngrams_of_lengths(words: Column, lengths: list[int]) -> Column:
    """Distinct word n-grams of ``words`` for each length in ``lengths``.

    A phrase of k normalized words is contained, as whole words, in a text exactly
    when it equals one of the text's k-grams, so phrase search becomes an equi-join.
    ``words`` should be a materialized column (not a re-evaluated expression).
    """
    parts = [ngrams(words, k) for k in sorted(set(lengths)) if k > 0]
    if not parts:
        return F.array().cast("array<string>")
    return F.array_distinct(F.flatten(F.array(*parts)))
