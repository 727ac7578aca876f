"""Column expressions for typing and bucketing raw values.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, with any
# surrounding white space.  Anything else (''/'tbd'/'N/A'/'1e3'/'0x1A') is not
# a number.
DECIMAL_TEXT = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"

# Sales tiers by inclusive lower bound on the sales figure (millions of units),
# highest tier first; anything below the last bound is tier 1.
TIER_LOWER_BOUNDS = [(6, 1.0), (5, 0.5), (4, 0.25), (3, 0.1), (2, 0.05)]

# Readable tier labels, by tier number.
TIER_LABELS = {
    1: "Below 50,000",
    2: "50,000 - 100,000",
    3: "100,000 - 250,000",
    4: "250,000 - 500,000",
    5: "500,000 - 1 million",
    6: "Above 1 million units sold",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: str | Column) -> Column:
    """Text to double when it is a plain decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.regexp_extract(c, DECIMAL_TEXT, 1).cast("double"))


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round halves to the even neighbour (8.5 -> 8, 7.5 -> 8)."""
    return F.bround(_col(c), digits)


def sales_tier(c: str | Column) -> Column:
    """Tier 1..6 of a sales figure; NULL stays NULL."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(None))
    for tier, bound in TIER_LOWER_BOUNDS:
        expr = expr.when(c >= bound, F.lit(tier))
    return expr.otherwise(F.lit(1)).cast("int")


def tier_label(c: str | Column) -> Column:
    """Readable label of a tier number, looked up by number (NULL for NULL)."""
    labels = F.create_map(*[x for k, v in sorted(TIER_LABELS.items()) for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(labels, _col(c))
