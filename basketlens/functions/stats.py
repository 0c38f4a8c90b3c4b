"""Exact order statistics without gathering a whole group, and t-test p-values.

``exact_quantiles`` returns the same values as NumPy's linear interpolation
(``median`` for p = 0.5) but never places the values of a group in one task.
Every group starts with the range from its smallest to its largest value.  A
pass cuts each range into equal parts, counts the values in each, and keeps the
parts that hold a wanted rank, narrowed to the values in them.  Passes go on
until each range is a single value: two or three suffice for prices.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 4096  # into which a pass cuts a range


def _narrow(values: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """For each wanted rank, the part of its range that holds it.

    The smallest and largest value are parts of their own, so every pass makes
    progress, even with infinite values.
    """
    x, low, high = F.col("_x"), F.col("_low"), F.col("_high")
    share = F.floor((x - low) / (high - low) * PARTS).cast("int")
    part = F.when(x == low, -1).when(x == high, PARTS + 1).otherwise(F.coalesce(F.least(share, F.lit(PARTS)), F.lit(0)))
    wide = ranges.select(*keys, "_low", "_high").distinct()
    held = values.join(wide, keys) if keys else values.crossJoin(F.broadcast(wide))  # without keys, two rows per probability at most
    parts = (held.where(x.between(low, high)).groupBy(*keys, "_low", part.alias("_part"))
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_x").alias("_from"), F.max("_x").alias("_to")))
    before = Window.partitionBy(*keys, "_low").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_below") + F.col("_before")
    return (parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).join(ranges, [*keys, "_low"])
            .where((F.col("_rank") >= first) & (F.col("_rank") < first + F.col("_n")))
            .select(*keys, "_size", "_rank", F.col("_from").alias("_low"), F.col("_to").alias("_high"), first.alias("_below")))


def exact_quantiles(df: DataFrame, keys: list[str], value: str | Column, probs: list[float],
                    names: list[str] | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group of ``keys``.

    Returns one row per group that has at least one non-null value, with one
    column per probability (named by ``names``).  Nulls are skipped, and so are
    groups with a null key.  With no ``keys`` the whole input is one group.
    ``df`` is read once per pass, so it should be a stored table.
    """
    from basketlens.session import stored

    names = names or [f"q{int(round(p * 1000))}" for p in probs]
    val = F.col(value) if isinstance(value, str) else value
    values = df.select(*keys, val.cast("double").alias("_x")).where(F.col("_x").isNotNull())
    places = [(F.col("_size") - 1) * F.lit(float(p)) for p in probs]
    ranks = F.array_distinct(F.array(*[side(h) for h in places for side in (F.floor, F.ceil)]))
    ranges = stored(values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"), F.min("_x").alias("_low"), F.max("_x").alias("_high"))
                    .where("_size > 0").select(*keys, "_size", F.explode(ranks).alias("_rank"), "_low", "_high", F.lit(0).cast("long").alias("_below")), "ranges")
    found = ranges.where("_low = _high")
    while not (wide := ranges.where("_low < _high")).isEmpty():
        ranges = stored(_narrow(values, wide, keys), "ranges")
        found = found.unionByName(ranges.where("_low = _high"))

    def at(rank: Column) -> Column:
        return F.max(F.when(F.col("_rank") == rank, F.col("_low")))

    def quantile(h: Column, low: Column, high: Column) -> Column:
        return F.when(low == high, low).otherwise(low + (h - F.floor(h)) * (high - low))

    ends = [side.alias(f"_{n}{end}") for n, h in enumerate(places) for end, side in (("a", at(F.floor(h))), ("b", at(F.ceil(h))))]
    return found.groupBy(*keys, "_size").agg(*ends).select(
        *keys, *[quantile(h, F.col(f"_{n}a"), F.col(f"_{n}b")).alias(name) for n, (h, name) in enumerate(zip(places, names))])


def exact_median(df: DataFrame, keys: list[str], value: str | Column, name: str) -> DataFrame:
    """Exact median per group (mean of the two middle values for even counts)."""
    return exact_quantiles(df, keys, value, [0.5], [name])


def t_two_sided_pvalue(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t with a whole number ``dof`` of degrees of freedom; NaN if undefined.

    For whole degrees of freedom the probability within ``t`` is a finite sum
    of powers of the cosine of atan(t / sqrt(dof)).
    """
    if not (dof > 0) or t is None or math.isnan(t):
        return float("nan")
    angle, odd = math.atan(abs(t) / math.sqrt(dof)), int(dof) % 2
    term = math.cos(angle) if odd else 1.0
    total = 0.0
    for power in range(odd, int(dof) - 1, 2):
        total += term
        term *= (power + 1) / (power + 2) * math.cos(angle) ** 2
    inside = 2 / math.pi * (angle + math.sin(angle) * total) if odd else math.sin(angle) * total
    return min(1.0, max(0.0, 1.0 - inside))
