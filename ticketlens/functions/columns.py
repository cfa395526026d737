"""Parsing and labelling expressions for listing and game columns.

All functions take and return ``Column`` objects built from Spark's built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scraped text fields (section, seats, zone, row, description) are cut to this many characters.
MAX_FIELD_CHARS = 63

# Stored price type: asking prices carry two decimals.
PRICE_TYPE = "decimal(12,2)"

# Plain decimal notation: optional sign, digits with an optional fraction. Surrounding
# white space is tolerated, as in a numeric cast; exponents, NaN and N/A are not prices.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$"

# Delimiters of a catalog description "Away at Home Tickets"; matched case-sensitively.
AWAY_HOME_DELIMITER = " at "
TICKETS_SUFFIX = " Tickets"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_field(text: Column | str, max_chars: int = MAX_FIELD_CHARS) -> Column:
    """First ``max_chars`` characters of a text field; NULL stays NULL."""
    return F.substring(_col(text), 1, max_chars)


def parse_price(text: Column | str) -> Column:
    """Price text as DECIMAL(12,2); NULL for NULL, empty, NaN, N/A or any non-number."""
    t = _col(text)
    return F.when(t.rlike(_DECIMAL_TEXT), F.trim(t).try_cast(PRICE_TYPE))


def price_cents(price: Column | str) -> Column:
    """A DECIMAL(12,2) price as a whole number of cents, held as DECIMAL(18,0)."""
    return (_col(price) * F.lit(100)).cast("decimal(18,0)")


def section_token(section: Column | str) -> Column:
    """Text after the last space of a section label, or all of it; not trimmed first."""
    return F.substring_index(_col(section), " ", -1)


def section_number(section: Column | str) -> Column:
    """Leading ASCII digits of the section token as BIGINT.

    0 when the token has no leading digit or the digits overflow 64 bits;
    NULL when the section itself is NULL. 'Suite 12A' gives 12, 'Suite A12' 0.
    """
    s = _col(section)
    digits = F.regexp_extract(section_token(s), r"^([0-9]+)", 1)
    return F.when(s.isNotNull(), F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint")))


def section_category(number: Column | str, mode: str = "round") -> Column:
    """Seating level of a section number: number / 100, rounded half up or down.

    ``mode="round"`` gives 49 -> 0, 50 -> 1, 150 -> 2; ``mode="floor"`` gives the
    hundreds digit (150 -> 1). A section number of 0 (unparsed) or NULL gives NULL.
    """
    n = F.nullif(_col(number), F.lit(0))
    # Exact integer arithmetic: no float rounding and no overflow near the 64-bit limit.
    hundreds = ((n - n % 100).cast("decimal(20,0)") / F.lit(100)).cast("bigint")
    if mode == "floor":
        return hundreds
    if mode != "round":
        raise ValueError(f"unknown category mode {mode!r}")
    return hundreds + F.when(n % 100 >= 50, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def away_team(description: Column | str) -> Column:
    """Text before the first ' at ' of a description, or all of it."""
    return F.substring_index(_col(description), AWAY_HOME_DELIMITER, 1)


def home_team(description: Column | str) -> Column:
    """Text after the last ' at ', cut before its first ' Tickets'."""
    after_last = F.substring_index(_col(description), AWAY_HOME_DELIMITER, -1)
    return F.substring_index(after_last, TICKETS_SUFFIX, 1)


def julian_day(ts: Column | str) -> Column:
    """Day of year as three zero-padded digits ('005', '366')."""
    return F.date_format(_col(ts), "DDD")


def year_day_label(ts: Column | str) -> Column:
    """Four-digit year, '_', three-digit day of year ('2026_087')."""
    return F.date_format(_col(ts), "yyyy_DDD")


def game_id(ts: Column | str, description: Column | str) -> Column:
    """Compact game label: day of year, away team and home team with no separator."""
    d = _col(description)
    return F.concat(julian_day(ts), away_team(d), home_team(d))


def days_out(event_date: Column | str, query_time: Column | str) -> Column:
    """Calendar days from the snapshot date to the game date; negative after the game.

    Both inputs are wall-clock TIMESTAMP_NTZ values, so no time zone shifts the dates.
    """
    return F.datediff(F.to_date(_col(event_date)), F.to_date(_col(query_time))).cast("bigint")


def years_out(event_date: Column | str, query_time: Column | str) -> Column:
    """Calendar year of the game minus calendar year of the snapshot."""
    return (F.year(_col(event_date)) - F.year(_col(query_time))).cast("bigint")


def normalized_words(text: Column | str) -> Column:
    """Lower-case text with every run of non-letters/digits turned into one space, padded.

    Containment of two normalized texts is a whole-word, case-insensitive phrase match.
    """
    lowered = F.lower(_col(text))
    return F.concat(F.lit(" "), F.regexp_replace(lowered, r"[^\p{L}\p{Nd}]+", " "), F.lit(" "))


def contains_phrase(text: Column | str, phrase: str | Column) -> Column:
    """Whole-word, case-insensitive containment; NULL text gives NULL (treat as no match).

    A literal phrase is normalized by the same expression, which Catalyst folds to a constant.
    """
    needle = F.lit(phrase) if isinstance(phrase, str) else phrase
    return F.contains(normalized_words(text), normalized_words(needle))


def collation_key(text: Column | str) -> Column:
    """Grouping key that ignores case and trailing spaces, as the stored labels are compared."""
    return F.rtrim(F.lower(_col(text)))


def wall_clock(value) -> Column:
    """A wall-clock TIMESTAMP_NTZ literal from a naive datetime or ISO text.

    Built from text, so neither the Python process zone nor the session zone shifts it.
    """
    import datetime as _dt

    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime.combine(value, _dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
