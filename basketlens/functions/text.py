"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: Unicode spaces, tabs, newlines
# and the ASCII separator controls.
_EDGE_SPACE = r"(?U)^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$"


def strip_all(col: Column) -> Column:
    """Remove white space of every kind from both ends (inner spaces stay)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def clean_label(col: Column, missing: str = "UNKNOWN") -> Column:
    """Null becomes ``missing``; then strip both ends and upper-case."""
    return F.upper(strip_all(F.coalesce(col, F.lit(missing))))


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``COUPON/MISC ITEMS`` becomes ``Coupon/Misc Items``; Spark's ``initcap``
    only starts words after spaces, so this works per character instead.
    """
    chars = F.split(F.lower(col), "")
    indexed = F.transform(chars, lambda c, i: F.when(
        (i == 0) | ~F.element_at(chars, i).rlike(r"^\p{L}$"), F.upper(c)).otherwise(c))
    return F.when(col.isNull(), F.lit(None)).otherwise(F.array_join(indexed, ""))
