"""Reference SQL (DuckDB dialect) stating what several queries return, for testing.

Each ``<name>.sql`` file beside this module is a plain statement over views named
like the input tables. Queries defined on top of the section statistics read a
``section_prices`` (or ``level_prices``) view, supplied here as a common table
expression built from the statistics statement itself.
"""

from __future__ import annotations

from importlib import resources

# Queries whose statement reads an intermediate view, and the statement that defines it.
_DERIVED = {
    "weighted_price_rollup": ("section_prices", "price_curve"),
    "tier_rule_matches": ("section_prices", "tier_rule_matches"),
    "tier_prices": ("section_prices", "price_curve"),
    "derive_tier_rules": ("section_prices", "price_curve"),
    "price_report": ("section_prices", "price_curve"),
    "venue_price_index": ("section_prices", "price_curve"),
    "price_report_by_level": ("level_prices", "category_prices"),
}
# Queries whose rows equal another query's.
_SAME_AS = {
    "dated_section_price_table": "price_curve",
    "section_prices": "price_curve",
    "streaming_price_curve": "price_curve",
    "tier_prices_by_insert": "tier_prices",
}


def _text(name: str) -> str:
    return resources.files("ticketlens.operators").joinpath(f"{name}.sql").read_text()


def _statement(name: str) -> str:
    """The statement without its leading comment lines."""
    return "\n".join(line for line in _text(name).splitlines() if not line.startswith("--")).strip()


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    names = [p.name[:-4] for p in resources.files("ticketlens.operators").iterdir() if p.name.endswith(".sql")]
    return sorted(set(names) | set(_SAME_AS))


def reference_sql(name: str) -> str:
    """The DuckDB statement for query ``name``, with any intermediate view inlined."""
    name = _SAME_AS.get(name, name)
    if name in _DERIVED:
        view, base = _DERIVED[name]
        base = "price_curve" if name == "tier_rule_matches" else base
        body = _statement(name)
        inner = _statement(base)
        if body.startswith("WITH "):
            return f"WITH {view} AS (\n{inner}\n),\n{body[5:]}"
        return f"WITH {view} AS (\n{inner}\n)\n{body}"
    return _text(name)
