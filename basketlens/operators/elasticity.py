"""Price elasticity per category and segment, and the views built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.demand import PAIR, REGRESSION_FEATURES, regression_panel, top_weekly_categories
from basketlens.operators.regression import grouped_ols
from basketlens.session import cut_lineage

FIT_COLUMNS = ["elasticity", "elasticity_raw", "elasticity_pvalue", "promo_effect", "display_effect",
               "mailer_effect", "festive_effect", "time_trend_effect", "r_squared", "adj_r_squared",
               "n_observations"]

ELASTICITY_COLUMNS = PAIR + FIT_COLUMNS + ["is_significant"]

# Promotion channels and the fitted effect that measures each.
CHANNELS = [("Discount", "promo_effect"), ("In-Store Display", "display_effect"), ("Mailer", "mailer_effect")]
CHANNELS_SHORT = [("Discount", "promo_effect"), ("Display", "display_effect"), ("Mailer", "mailer_effect")]
# Channels in tie-break order for the best channel per segment.
BEST_CHANNEL_ORDER = [("In-Store Displays", "display_effect"), ("Mailers", "mailer_effect"),
                      ("Discounts", "promo_effect")]


def demand_fit(panel: DataFrame, keys: list[str]) -> DataFrame:
    """Log-log demand regression per group, named as elasticity and channel effects."""
    fit = grouped_ols(panel, keys, "log_quantity", REGRESSION_FEATURES)
    return fit.select(
        *keys,
        F.least(F.col("coef_log_price"), F.lit(0.0)).alias("elasticity"),
        F.col("coef_log_price").alias("elasticity_raw"),
        F.col("pvalue_log_price").alias("elasticity_pvalue"),
        F.col("coef_promo_share").alias("promo_effect"),
        F.col("coef_display_share").alias("display_effect"),
        F.col("coef_mailer_share").alias("mailer_effect"),
        F.col("coef_is_festive").alias("festive_effect"),
        F.col("coef_time_trend").alias("time_trend_effect"),
        "r_squared", "adj_r_squared", "n_observations",
    )


def prediction_errors(panel: DataFrame, test_weeks: int = 26, min_weeks: int = 20) -> DataFrame:
    """Errors of each pair's demand regression in the last ``test_weeks`` weeks, which it was not fitted on.

    ``panel`` is a regression panel.  Errors are mean absolute differences of
    log quantity; the naive prediction is the mean of the fitted weeks.  Pairs
    with fewer than ``min_weeks`` weeks to fit on, or none to test, have no row.
    """
    last = panel.agg(F.max("WEEK_NO")).scalar()
    split = cut_lineage(panel.select(*PAIR, "log_quantity", *REGRESSION_FEATURES, (F.col("WEEK_NO") > last - test_weeks).alias("_test")))
    known, later = split.where("not _test"), split.where("_test")
    means = known.groupBy(*PAIR).agg(F.avg("log_quantity").alias("_mean"))
    models = (grouped_ols(known, PAIR, "log_quantity", REGRESSION_FEATURES).withColumnRenamed("n_observations", "fit_weeks")
              .where(F.col("fit_weeks") >= min_weeks).join(means, PAIR))
    predicted = sum((F.col(f"coef_{name}") * F.col(name) for name in REGRESSION_FEATURES), F.col("intercept"))
    actual = F.col("log_quantity")
    return (later.join(models, PAIR).groupBy(*PAIR, "fit_weeks")
            .agg(F.count(F.lit(1)).alias("test_weeks"), F.avg(F.abs(predicted - actual)).alias("model_error"),
                 F.avg(F.abs(F.col("_mean") - actual)).alias("naive_error"))
            .select(*PAIR, "fit_weeks", "test_weeks", "model_error", "naive_error",
                    (F.col("model_error") < F.col("naive_error")).alias("is_useful")))


def keep_top_categories(weekly: DataFrame, n: int | None) -> DataFrame:
    """Restrict the panel to the ``n`` busiest categories (all when ``n`` is None)."""
    if n is None:
        return weekly
    top = top_weekly_categories(weekly, n).select("COMMODITY_DESC")
    return weekly.join(F.broadcast(top), on="COMMODITY_DESC", how="left_semi")


def estimate_elasticities(weekly: DataFrame, top_n: int | None = 15, min_weeks: int = 20) -> DataFrame:
    """Elasticity per (category, segment) for the busiest categories, with a significance flag."""
    panel = regression_panel(keep_top_categories(weekly, top_n), PAIR, ["WEEK_NO"], min_weeks)
    fit = demand_fit(panel, PAIR)
    return fit.withColumn("is_significant", F.coalesce(F.col("elasticity_pvalue") < 0.05, F.lit(False))) \
        .select(*ELASTICITY_COLUMNS)


def category_elasticity(weekly: DataFrame, top_n: int | None = 20, min_weeks: int = 20) -> DataFrame:
    """One pooled elasticity per category: segment rows are separate observations."""
    panel = regression_panel(keep_top_categories(weekly, top_n), ["COMMODITY_DESC"],
                             ["WEEK_NO", "SEGMENT_NAME"], min_weeks)
    return demand_fit(panel, ["COMMODITY_DESC"]).select("COMMODITY_DESC", *FIT_COLUMNS)


def _with_fallback(df: DataFrame, cond, fallback: DataFrame) -> DataFrame:
    """Rows of ``df`` meeting ``cond``, or all of ``fallback`` when none does."""
    hits = df.agg(F.count(F.when(cond, 1))).scalar()
    chosen = df.where(cond & (hits > 0))
    other = fallback.where(hits == 0)
    return chosen.unionByName(other)


def elasticity_pivot(el: DataFrame) -> DataFrame:
    """Long-form heat map: significant rows (all if none), then negative ones (the whole input if none)."""
    sig = _with_fallback(el, F.col("is_significant"), el)
    neg = _with_fallback(sig, F.col("elasticity") < 0, el)
    cells = neg.groupBy(*PAIR).agg(F.avg("elasticity").alias("value"))
    row_mean = F.avg("value").over(Window.partitionBy("COMMODITY_DESC"))
    with_mean = cells.withColumn("row_mean", row_mean)
    order = with_mean.select("COMMODITY_DESC", "row_mean").distinct().select(
        "COMMODITY_DESC",
        F.dense_rank().over(Window.orderBy(F.col("row_mean").asc_nulls_last(), "COMMODITY_DESC"))
        .cast("int").alias("category_order"))
    return with_mean.join(order, on="COMMODITY_DESC").select(*PAIR, "value", "row_mean", "category_order")


def filtered_elasticity_rows(el: DataFrame, min_obs: int = 20, sig_only: bool = True) -> DataFrame:
    kept = el.where(F.col("n_observations") >= min_obs)
    if sig_only:
        kept = kept.where(F.col("is_significant"))
    return kept


def filtered_elasticity(el: DataFrame, min_obs: int = 20, sig_only: bool = True) -> DataFrame:
    """Elasticities with enough observations (and significant when asked); no fallback."""
    return filtered_elasticity_rows(el, min_obs, sig_only).select(*PAIR, "elasticity")


def _channels_long(el: DataFrame, channels) -> DataFrame:
    return el.select("SEGMENT_NAME", F.explode(F.array(*[
        F.struct(F.lit(label).alias("channel"), F.col(col).alias("effect")) for label, col in channels
    ])).alias("c")).select("SEGMENT_NAME", "c.channel", "c.effect")


def channel_median_effect(el: DataFrame) -> DataFrame:
    """Exact median effect per segment and channel over all fitted rows (nulls skipped).

    A segment has one row per fitted category, so the group is small.
    """
    return _channels_long(el, CHANNELS).groupBy("SEGMENT_NAME", "channel").agg(F.median("effect").alias("effect"))


def channel_mean_effect(el: DataFrame, min_obs: int = 20, sig_only: bool = True) -> DataFrame:
    """Mean effect per segment and channel over the filtered elasticity rows."""
    rows = filtered_elasticity_rows(el, min_obs, sig_only)
    return _channels_long(rows, CHANNELS_SHORT).groupBy("SEGMENT_NAME", "channel").agg(F.avg("effect").alias("effect"))


def sensitivity_extremes(el: DataFrame) -> DataFrame:
    """The three most price-sensitive pairs (with 10% cut lift) and the three least sensitive above −0.5."""
    most = (el.orderBy(F.col("elasticity").asc_nulls_last(), *PAIR).limit(3)
            .select(F.lit("most").alias("kind"), *PAIR, "elasticity",
                    F.abs(F.col("elasticity") * 10).alias("lift_pct_10")))
    least = (el.where(F.col("elasticity") > -0.5).orderBy(F.col("elasticity").desc(), *PAIR).limit(3)
             .select(F.lit("least").alias("kind"), *PAIR, "elasticity", F.lit(None).cast("double").alias("lift_pct_10")))
    both = most.unionByName(least)
    direction = F.when(F.col("kind") == "most", F.col("elasticity")).otherwise(-F.col("elasticity"))
    w = Window.partitionBy("kind").orderBy(direction, *PAIR)
    return both.select("kind", F.row_number().over(w).cast("int").alias("rank"), *PAIR, "elasticity", "lift_pct_10")


def best_channel(el: DataFrame) -> DataFrame:
    """Per segment, the channel with the largest mean effect (null mean counts as −999)."""
    means = el.groupBy("SEGMENT_NAME").agg(*[F.avg(col).alias(label) for label, col in BEST_CHANNEL_ORDER])
    long = means.select("SEGMENT_NAME", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(label).alias("channel"),
                 F.coalesce(F.col(f"`{label}`"), F.lit(-999.0)).alias("mean_effect"))
        for i, (label, _) in enumerate(BEST_CHANNEL_ORDER)])).alias("c")).select("SEGMENT_NAME", "c.*")
    w = Window.partitionBy("SEGMENT_NAME").orderBy(F.col("mean_effect").desc(), "pos")
    return long.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("SEGMENT_NAME", "channel", "mean_effect")
