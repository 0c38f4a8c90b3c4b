"""Preparation of purchase lines: cleaning, pricing, lookups, exposure and week features.

The master line table joins cleaned lines to cleaned products, cleaned
household demographics and the first exposure row per product, store and
week.  Lookups keep their first row per key in stored order; that choice is
made with ``min_by`` over the ``_row_order`` struct, an aggregate that combines
partially on every executor, so even a key with very many rows is never
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.numeric import flag, plain_number
from basketlens.functions.text import clean_label
from basketlens.session import cut_lineage, lookup_table, stored
from basketlens.sources.feeds import FEED_SCHEMAS, ROW_ORDER

TRANSACTION_COLUMNS = [c for c, _ in FEED_SCHEMAS["transaction_data"]]
PRODUCT_TEXTS = ["DEPARTMENT", "COMMODITY_DESC", "SUB_COMMODITY_DESC", "BRAND"]

# Income band to a representative yearly income in dollars.
INCOME_LOOKUP = {
    "Under 15K": 10000, "15-24K": 20000, "25-34K": 30000, "35-49K": 42000, "50-74K": 62000,
    "75-99K": 87000, "100-124K": 112000, "125-149K": 137000, "150-174K": 162000,
    "175-199K": 187000, "200-249K": 225000, "250K+": 275000,
}

PRICING_COLUMNS = ["UNIT_PRICE", "TOTAL_DISCOUNT", "SHELF_PRICE", "SHELF_UNIT_PRICE",
                   "DISCOUNT_DEPTH", "ON_PROMO", "HAS_RETAIL_DISC", "HAS_COUPON_DISC"]
WEEK_COLUMNS = ["QUARTER", "MONTH_PROXY", "YEAR_HALF", "IS_FESTIVE"]

MASTER_COLUMNS = (TRANSACTION_COLUMNS + PRODUCT_TEXTS
                  + ["INCOME_DESC", "HOUSEHOLD_SIZE_DESC", "INCOME_NUMERIC", "HH_SIZE_NUMERIC"]
                  + PRICING_COLUMNS + ["HAD_DISPLAY", "HAD_MAILER"] + WEEK_COLUMNS)

EXPOSURE_KEYS = ["PRODUCT_ID", "STORE_ID", "WEEK_NO"]

# How lines and exposure are dealt out for their join.  A basket belongs to one
# store and week, so its lines travel and are stored together: its household,
# day and number then compress well, and later counts of baskets shrink before
# their own shuffle.
STORE_WEEK = ["STORE_ID", "WEEK_NO"]

# Most exposure files whose ranks are broadcast (about 24 MB).
_BROADCAST_FILES = 1_000_000

# Most marks of repeated rows that are broadcast (about 160 MB).
_BROADCAST_MARKS = 4_000_000


def first_per_key(df: DataFrame, keys: list[str], order_col: str = ROW_ORDER) -> DataFrame:
    """Keep the first row per key by ``order_col``; the order column is dropped."""
    payload = [c for c in df.columns if c not in keys and c != order_col]
    if not payload:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in payload]), F.col(order_col)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload])


def repeat_marks(rows: DataFrame) -> DataFrame | None:
    """Hashes that more than one row of ``rows`` has; None if they are too many to broadcast.

    Hashes are dealt out before they are counted: nearly all differ, so
    counting them where they are read would only fill memory.
    """
    marks = stored(rows.select(F.xxhash64(*rows.columns).alias("_mark")).repartition("_mark").groupBy("_mark").agg(F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") > 1).select("_mark"), "repeat-marks")
    return F.broadcast(marks) if marks.count() <= _BROADCAST_MARKS else None


def split_by_marks(rows: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose hash is not among ``marks``, and those whose hash is."""
    marked = rows.withColumn("_mark", F.xxhash64(*rows.columns))
    return tuple(marked.join(marks, "_mark", how).drop("_mark") for how in ("left_anti", "left_semi"))


def drop_repeats(rows: DataFrame) -> DataFrame:
    """Drop whole-row repeats (nulls equal).

    Equal rows have equal hashes, so a row whose hash occurs once has no
    repeat and stays where it is.  Only the hashes are shuffled, and the few
    rows that share one, which are then compared in full.
    """
    marks = repeat_marks(rows)
    if marks is None:
        return rows.dropDuplicates()
    single, shared = split_by_marks(rows, marks)
    return single.unionByName(shared.dropDuplicates())


def rows_not_in(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct ``rows`` that are not among ``known`` (nulls equal); as in ``drop_repeats``, few of them are shuffled."""
    marks = repeat_marks(rows.unionByName(known))
    if marks is None:
        return rows.subtract(known)
    single, shared = split_by_marks(rows, marks)
    return single.unionByName(shared.subtract(split_by_marks(known, marks)[1]))


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Drop whole-row repeats (nulls equal), then keep positive sales and quantity.

    The filter is a function of the row alone, so applying it before the
    de-duplication gives the same rows while letting Parquet skip data early.
    """
    cols = [c for c in lines.columns if c != ROW_ORDER]
    return drop_repeats(lines.select(*cols).where((F.col("SALES_VALUE") > 0) & (F.col("QUANTITY") > 0)))


def line_pricing(lines: DataFrame) -> DataFrame:
    """Unit and shelf prices, total discount, discount depth and promotion flags per line."""
    total = (F.abs(F.col("RETAIL_DISC")) + F.abs(F.col("COUPON_DISC"))
             + F.abs(F.col("COUPON_MATCH_DISC")))
    return (lines
            .withColumn("UNIT_PRICE", F.try_divide(F.col("SALES_VALUE"), F.col("QUANTITY")))
            .withColumn("TOTAL_DISCOUNT", total)
            .withColumn("SHELF_PRICE", F.col("SALES_VALUE") + F.col("TOTAL_DISCOUNT"))
            .withColumn("SHELF_UNIT_PRICE", F.try_divide(F.col("SHELF_PRICE"), F.col("QUANTITY")))
            .withColumn("DISCOUNT_DEPTH", F.when(F.col("SHELF_PRICE") > 0,
                                                 F.col("TOTAL_DISCOUNT") / F.col("SHELF_PRICE"))
                        .otherwise(F.lit(0.0)))
            .withColumn("ON_PROMO", flag(F.col("TOTAL_DISCOUNT") > 0))
            .withColumn("HAS_RETAIL_DISC", flag(F.col("RETAIL_DISC") != 0))
            .withColumn("HAS_COUPON_DISC", flag(F.col("COUPON_DISC") != 0)))


def clean_products(products: DataFrame, order_col: str = ROW_ORDER) -> DataFrame:
    """First row per product; the four texts become UNKNOWN when null, then stripped and upper-cased."""
    first = first_per_key(products, ["PRODUCT_ID"], order_col)
    cleaned = first.withColumns({c: clean_label(F.col(c)) for c in PRODUCT_TEXTS})
    return cleaned.select(*[c for c, _ in FEED_SCHEMAS["product"]],
                          *[c for c in cleaned.columns if c not in dict(FEED_SCHEMAS["product"])])


def income_numeric(col: Column) -> Column:
    """Exact lookup of an income band; anything else is null."""
    pairs = []
    for band, value in INCOME_LOOKUP.items():
        pairs += [F.lit(band), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), col).cast("bigint")


def clean_demographics(demo: DataFrame, order_col: str = ROW_ORDER) -> DataFrame:
    """First row per household, with numeric income and household size."""
    first = first_per_key(demo, ["household_key"], order_col)
    declared = [c for c, _ in FEED_SCHEMAS["hh_demographic"]]
    extra = [c for c in first.columns if c not in declared]
    return first.select(
        *declared, *extra,
        income_numeric(F.col("INCOME_DESC")).alias("INCOME_NUMERIC"),
        plain_number(F.regexp_replace(F.col("HOUSEHOLD_SIZE_DESC"), r"\+", "")).alias("HH_SIZE_NUMERIC"),
    )


def quarter(week: Column) -> Column:
    """Thirteen-week quarter of a relative week number, from 1."""
    return (F.floor((week - 1) / 13) + 1).cast("int")


def time_features(lines: DataFrame, week: str = "WEEK_NO") -> DataFrame:
    """Quarter, month proxy, year half and festive flag from the relative week number."""
    w = F.col(week)
    return lines.withColumns({
        "QUARTER": quarter(w),
        "MONTH_PROXY": (F.floor((w - 1) / 4) + 1).cast("int"),
        "YEAR_HALF": F.when(w <= 52, 1).when(w.isNotNull(), 2).cast("int"),
        "IS_FESTIVE": F.when(w.between(40, 52) | w.between(92, 102), 1)
                       .when(w.isNotNull(), 0).cast("int"),
    })


def by_store_and_week(df: DataFrame) -> DataFrame:
    """Deal rows out by ``STORE_WEEK``; a join on these and further keys then needs no other shuffle.

    Spark reuses such a partitioning for a join only where this setting allows it.
    """
    df.sparkSession.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    return df.repartition(*STORE_WEEK)


def first_exposure(causal: DataFrame, values: dict[str, Column], order_col: str = ROW_ORDER,
                   keys: list[str] = EXPOSURE_KEYS, store_week: bool = False) -> DataFrame:
    """``values`` of the first exposure row per ``keys`` (product, store and week) in stored order.

    The stored position (file, row) becomes one long: the file's rank among
    the feed's files, shifted past the row index.  With numeric values and a
    long ordering, ``min_by`` runs as a hash aggregate, so the exposure feed is
    never sorted to pick its rows.  It keeps one row per key while it reads.
    The ranks are broadcast, two numbers per file, so the feed is not shuffled
    to find them; only a feed of more than ``_BROADCAST_FILES`` files is.
    With ``store_week``, the result is dealt out by store and week, ready for a
    join with lines that are dealt out likewise.
    """
    file = F.col(order_col).dropFields("row")
    files = cut_lineage(causal.select(file.alias("_source")).distinct())
    ranks = files.select(F.xxhash64("_source").alias("_file"),
                         (F.row_number().over(Window.orderBy("_source")) - 1).cast("long").alias("_rank"))
    if files.count() <= _BROADCAST_FILES:
        ranks = F.broadcast(ranks)
    positioned = causal.select(*keys, *[value.alias(name) for name, value in values.items()], F.xxhash64(file).alias("_file"),
                               F.col(f"{order_col}.row").cast("long").alias("_row")).join(ranks, on="_file")
    order = (F.col("_rank") * F.lit(1 << 40) + F.col("_row")).alias("_order")
    ordered = positioned.select(*keys, *values, order)
    return ((by_store_and_week(ordered) if store_week else ordered)
            .groupBy(*keys).agg(*[F.min_by(name, "_order").alias(name) for name in values]))


def exposure_lookup(causal: DataFrame, order_col: str = ROW_ORDER, keys: list[str] = EXPOSURE_KEYS,
                    store_week: bool = False) -> DataFrame:
    """First exposure row per (product, store, week) with numeric display and mailer codes."""
    values = {"_display": plain_number(F.col("display")), "_mailer": plain_number(F.col("mailer"))}
    return first_exposure(causal, values, order_col, keys, store_week)


def promo_exposure(lines: DataFrame, causal: DataFrame, order_col: str = ROW_ORDER, keys: list[str] = EXPOSURE_KEYS) -> DataFrame:
    """Left-join exposure on product, store and week; codes that are not plain numbers count as 0.

    ``keys`` may name further columns of both that follow from these three.
    """
    joined = by_store_and_week(lines).join(exposure_lookup(causal, order_col, keys, store_week=True), on=keys, how="left")
    return (joined
            .withColumn("display_num", F.coalesce(F.col("_display"), F.lit(0.0)))
            .withColumn("mailer_num", F.coalesce(F.col("_mailer"), F.lit(0.0)))
            .withColumn("HAD_DISPLAY", flag(F.col("display_num") > 0))
            .withColumn("HAD_MAILER", flag(F.col("mailer_num") > 0))
            .drop("_display", "_mailer"))


def enrich_lines(lines: DataFrame, products: DataFrame, demographics: DataFrame) -> DataFrame:
    """Left-join cleaned lines to cleaned products and cleaned demographics.

    Both lookups are unique per key, so the line count is kept.  Lookups of up
    to a few million rows go to the lines, which then need no shuffle; a hot
    product key of a larger catalog is split by the skew-join handling.
    """
    prod = lookup_table(products.select("PRODUCT_ID", *PRODUCT_TEXTS))
    demo = lookup_table(demographics.select("household_key", "INCOME_DESC", "HOUSEHOLD_SIZE_DESC",
                                            "INCOME_NUMERIC", "HH_SIZE_NUMERIC"))
    return lines.join(prod, on="PRODUCT_ID", how="left").join(demo, on="household_key", how="left")


def prepare_master_lines(transactions: DataFrame, products: DataFrame, demographics: DataFrame,
                         causal: DataFrame, order_col: str = ROW_ORDER) -> DataFrame:
    """The master purchase-line table: cleaned, priced, enriched, with exposure and week features.

    ``products``, ``demographics`` and ``causal`` are raw feeds carrying the
    stored-order column; ``transactions`` is the raw purchase-line feed.  The
    texts are attached after the exposure, so that its shuffle doesn't carry
    them.  That join goes by quarter first: large feeds come out of it in the
    order in which the table is written, and wide rows need no further sort.
    """
    by_quarter = [df.withColumn("_quarter", quarter(F.col("WEEK_NO"))) for df in (clean_transactions(transactions), causal)]
    exposed = promo_exposure(*by_quarter, order_col, ["_quarter", *EXPOSURE_KEYS])
    enriched = enrich_lines(exposed, clean_products(products, order_col),
                            clean_demographics(demographics, order_col))
    return time_features(line_pricing(enriched)).withColumn("QUARTER", F.col("_quarter")).select(*MASTER_COLUMNS)


# Equivalent DuckDB SQL over the raw feeds for the preparation steps.  Stored
# order is the scan order, which ``row_number() OVER ()`` follows for a
# single Parquet file.
CLEAN_TRANSACTIONS_SQL = """
SELECT DISTINCT * FROM transaction_data WHERE SALES_VALUE > 0 AND QUANTITY > 0
"""

LINE_PRICING_SQL = """
WITH c AS (SELECT DISTINCT * FROM transaction_data WHERE SALES_VALUE > 0 AND QUANTITY > 0),
p AS (SELECT *, abs(RETAIL_DISC) + abs(COUPON_DISC) + abs(COUPON_MATCH_DISC) AS TOTAL_DISCOUNT FROM c)
SELECT BASKET_ID, PRODUCT_ID, QUANTITY, SALES_VALUE,
  SALES_VALUE / QUANTITY AS UNIT_PRICE, TOTAL_DISCOUNT,
  SALES_VALUE + TOTAL_DISCOUNT AS SHELF_PRICE,
  (SALES_VALUE + TOTAL_DISCOUNT) / QUANTITY AS SHELF_UNIT_PRICE,
  CASE WHEN SALES_VALUE + TOTAL_DISCOUNT > 0 THEN TOTAL_DISCOUNT / (SALES_VALUE + TOTAL_DISCOUNT) ELSE 0 END AS DISCOUNT_DEPTH,
  CASE WHEN TOTAL_DISCOUNT > 0 THEN 1 ELSE 0 END AS ON_PROMO,
  CASE WHEN RETAIL_DISC <> 0 THEN 1 ELSE 0 END AS HAS_RETAIL_DISC,
  CASE WHEN COUPON_DISC <> 0 THEN 1 ELSE 0 END AS HAS_COUPON_DISC
FROM p
"""

CLEAN_PRODUCTS_SQL = """
WITH o AS (SELECT *, row_number() OVER () AS rn FROM product),
f AS (SELECT *, row_number() OVER (PARTITION BY PRODUCT_ID ORDER BY rn) AS k FROM o)
SELECT PRODUCT_ID, MANUFACTURER,
  upper(regexp_replace(coalesce(DEPARTMENT, 'UNKNOWN'), '^\\s+|\\s+$', '', 'g')) AS DEPARTMENT,
  upper(regexp_replace(coalesce(BRAND, 'UNKNOWN'), '^\\s+|\\s+$', '', 'g')) AS BRAND,
  upper(regexp_replace(coalesce(COMMODITY_DESC, 'UNKNOWN'), '^\\s+|\\s+$', '', 'g')) AS COMMODITY_DESC,
  upper(regexp_replace(coalesce(SUB_COMMODITY_DESC, 'UNKNOWN'), '^\\s+|\\s+$', '', 'g')) AS SUB_COMMODITY_DESC,
  CURR_SIZE_OF_PRODUCT
FROM f WHERE k = 1
"""

CLEAN_DEMOGRAPHICS_SQL = """
WITH o AS (SELECT *, row_number() OVER () AS rn FROM hh_demographic),
f AS (SELECT *, row_number() OVER (PARTITION BY household_key ORDER BY rn) AS k FROM o)
SELECT household_key, AGE_DESC, MARITAL_STATUS_CODE, INCOME_DESC, HOMEOWNER_DESC, HH_COMP_DESC,
  HOUSEHOLD_SIZE_DESC, KID_CATEGORY_DESC,
  CAST(CASE INCOME_DESC WHEN 'Under 15K' THEN 10000 WHEN '15-24K' THEN 20000 WHEN '25-34K' THEN 30000
    WHEN '35-49K' THEN 42000 WHEN '50-74K' THEN 62000 WHEN '75-99K' THEN 87000
    WHEN '100-124K' THEN 112000 WHEN '125-149K' THEN 137000 WHEN '150-174K' THEN 162000
    WHEN '175-199K' THEN 187000 WHEN '200-249K' THEN 225000 WHEN '250K+' THEN 275000 END AS BIGINT) AS INCOME_NUMERIC,
  CASE WHEN regexp_full_match(replace(HOUSEHOLD_SIZE_DESC, '+', ''), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
       THEN CAST(replace(HOUSEHOLD_SIZE_DESC, '+', '') AS DOUBLE) END AS HH_SIZE_NUMERIC
FROM f WHERE k = 1
"""

TIME_FEATURES_SQL = """
SELECT BASKET_ID, PRODUCT_ID, WEEK_NO,
  CAST(floor((WEEK_NO - 1) / 13) + 1 AS INT) AS QUARTER,
  CAST(floor((WEEK_NO - 1) / 4) + 1 AS INT) AS MONTH_PROXY,
  CASE WHEN WEEK_NO <= 52 THEN 1 WHEN WEEK_NO IS NOT NULL THEN 2 END AS YEAR_HALF,
  CASE WHEN WEEK_NO BETWEEN 40 AND 52 OR WEEK_NO BETWEEN 92 AND 102 THEN 1
       WHEN WEEK_NO IS NOT NULL THEN 0 END AS IS_FESTIVE
FROM transaction_data
"""

EXPOSURE_LOOKUP_SQL = """
SELECT PRODUCT_ID, STORE_ID, WEEK_NO,
  CASE WHEN regexp_full_match(display, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(display AS DOUBLE) END AS d,
  CASE WHEN regexp_full_match(mailer, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(mailer AS DOUBLE) END AS m
FROM (SELECT *, row_number() OVER (PARTITION BY PRODUCT_ID, STORE_ID, WEEK_NO ORDER BY rn) AS k
      FROM (SELECT *, row_number() OVER () AS rn FROM causal_data))
WHERE k = 1
"""

PROMO_EXPOSURE_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM transaction_data WHERE SALES_VALUE > 0 AND QUANTITY > 0),
e AS ({EXPOSURE_LOOKUP_SQL})
SELECT c.BASKET_ID, c.PRODUCT_ID, c.STORE_ID, c.WEEK_NO,
  coalesce(e.d, 0.0) AS display_num, coalesce(e.m, 0.0) AS mailer_num,
  CASE WHEN coalesce(e.d, 0) > 0 THEN 1 ELSE 0 END AS HAD_DISPLAY,
  CASE WHEN coalesce(e.m, 0) > 0 THEN 1 ELSE 0 END AS HAD_MAILER
FROM c LEFT JOIN e ON c.PRODUCT_ID = e.PRODUCT_ID AND c.STORE_ID = e.STORE_ID AND c.WEEK_NO = e.WEEK_NO
"""

ENRICH_LINES_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM transaction_data WHERE SALES_VALUE > 0 AND QUANTITY > 0),
p AS ({CLEAN_PRODUCTS_SQL}), d AS ({CLEAN_DEMOGRAPHICS_SQL})
SELECT c.household_key, c.BASKET_ID, c.PRODUCT_ID, c.SALES_VALUE, p.DEPARTMENT, p.COMMODITY_DESC,
  p.SUB_COMMODITY_DESC, p.BRAND, d.INCOME_DESC, d.HOUSEHOLD_SIZE_DESC, d.INCOME_NUMERIC, d.HH_SIZE_NUMERIC
FROM c LEFT JOIN p ON c.PRODUCT_ID = p.PRODUCT_ID LEFT JOIN d ON c.household_key = d.household_key
"""

MASTER_LINES_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM transaction_data WHERE SALES_VALUE > 0 AND QUANTITY > 0),
p AS ({CLEAN_PRODUCTS_SQL}), d AS ({CLEAN_DEMOGRAPHICS_SQL}), e AS ({EXPOSURE_LOOKUP_SQL}),
j AS (
  SELECT c.*, p.DEPARTMENT, p.COMMODITY_DESC, p.SUB_COMMODITY_DESC, p.BRAND,
    d.INCOME_DESC, d.HOUSEHOLD_SIZE_DESC, d.INCOME_NUMERIC, d.HH_SIZE_NUMERIC,
    abs(c.RETAIL_DISC) + abs(c.COUPON_DISC) + abs(c.COUPON_MATCH_DISC) AS TOTAL_DISCOUNT,
    coalesce(e.d, 0) AS dn, coalesce(e.m, 0) AS mn
  FROM c LEFT JOIN p ON c.PRODUCT_ID = p.PRODUCT_ID LEFT JOIN d ON c.household_key = d.household_key
  LEFT JOIN e ON c.PRODUCT_ID = e.PRODUCT_ID AND c.STORE_ID = e.STORE_ID AND c.WEEK_NO = e.WEEK_NO)
SELECT household_key, BASKET_ID, DAY, PRODUCT_ID, QUANTITY, SALES_VALUE, STORE_ID, RETAIL_DISC,
  TRANS_TIME, WEEK_NO, COUPON_DISC, COUPON_MATCH_DISC, DEPARTMENT, COMMODITY_DESC, SUB_COMMODITY_DESC,
  BRAND, INCOME_DESC, HOUSEHOLD_SIZE_DESC, INCOME_NUMERIC, HH_SIZE_NUMERIC,
  SALES_VALUE / QUANTITY AS UNIT_PRICE, TOTAL_DISCOUNT, SALES_VALUE + TOTAL_DISCOUNT AS SHELF_PRICE,
  (SALES_VALUE + TOTAL_DISCOUNT) / QUANTITY AS SHELF_UNIT_PRICE,
  CASE WHEN SALES_VALUE + TOTAL_DISCOUNT > 0 THEN TOTAL_DISCOUNT / (SALES_VALUE + TOTAL_DISCOUNT) ELSE 0 END AS DISCOUNT_DEPTH,
  CASE WHEN TOTAL_DISCOUNT > 0 THEN 1 ELSE 0 END AS ON_PROMO,
  CASE WHEN RETAIL_DISC <> 0 THEN 1 ELSE 0 END AS HAS_RETAIL_DISC,
  CASE WHEN COUPON_DISC <> 0 THEN 1 ELSE 0 END AS HAS_COUPON_DISC,
  CASE WHEN dn > 0 THEN 1 ELSE 0 END AS HAD_DISPLAY, CASE WHEN mn > 0 THEN 1 ELSE 0 END AS HAD_MAILER,
  CAST(floor((WEEK_NO - 1) / 13) + 1 AS INT) AS QUARTER,
  CAST(floor((WEEK_NO - 1) / 4) + 1 AS INT) AS MONTH_PROXY,
  CASE WHEN WEEK_NO <= 52 THEN 1 WHEN WEEK_NO IS NOT NULL THEN 2 END AS YEAR_HALF,
  CASE WHEN WEEK_NO BETWEEN 40 AND 52 OR WEEK_NO BETWEEN 92 AND 102 THEN 1
       WHEN WEEK_NO IS NOT NULL THEN 0 END AS IS_FESTIVE
FROM j
"""
