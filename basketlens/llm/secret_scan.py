"""Secrets in texts, told from copied examples by who owns them.

A scan finds assignments of passwords and tokens, access keys, long
hexadecimal values, and other long mixed values.  Each value is then counted
over the whole corpus by distinct documents and owners.  A value found with
several owners is a widely copied example; one that a single owner holds looks
live.  Long mixed values are only reported where they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import ROW_KEY, let, read_table, store, with_row_key

# Kinds of secrets in the order of the report: the pattern, the group that
# holds the value, and its shortest length.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "mixed": (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{24,}", 0, 24),
}
BASE_KINDS = ("assign", "access", "hex")


PART = 256  # matches placed together; a longer list would be copied anew for each of its matches


def _spans(text: Column, order: int, kind: str) -> Column:
    """Every match as a struct of start, order, end, kind and the hash of its value; offsets in characters.

    The parts between matches and the matches take turns, so their running
    length gives the offsets.  Lengths are summed over pieces of the list first,
    then within each piece, so the time grows with the number of matches.
    """
    pattern, group, shortest = KINDS[kind]
    found = F.arrays_zip(F.split(text, pattern).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    span = "array<struct<start int, kind_order int, end int, kind string, value_hash binary>>"

    def length(x: Column) -> Column:
        return F.char_length(x["gap"]) + F.coalesce(F.char_length(x["match"]), F.lit(0))

    def place(piece: Column, begin: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            start, end = state["at"] + F.char_length(x["gap"]), state["at"] + length(x)
            one = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(kind).alias("kind"),
                           F.unhex(F.sha2(x["value"], 256)).alias("value_hash"))
            return F.struct(end.alias("at"), F.when(F.char_length(x["value"]) >= shortest, F.array_append(state["spans"], one))
                            .otherwise(state["spans"]).alias("spans"))
        return F.aggregate(piece, F.struct(begin.alias("at"), F.array().cast(span).alias("spans")), step, lambda s: s["spans"])

    def in_pieces(matches: Column) -> Column:
        pieces = F.transform(F.sequence(F.lit(0), F.size(matches) - 1, F.lit(PART)), lambda n: F.slice(matches, n + 1, PART))
        return let(pieces, lambda all_: F.flatten(F.zip_with(all_, F.aggregate(
            all_, F.array(F.lit(0)), lambda begins, piece: F.array_append(
                begins, F.element_at(begins, -1) + F.aggregate(piece, F.lit(0), lambda n, x: n + length(x)))),
            lambda piece, begin: F.when(piece.isNull(), F.array().cast(span)).otherwise(place(piece, begin)))))

    return F.when(text.rlike(pattern), let(found, in_pieces)).otherwise(F.array().cast(span))


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """Per row its key, id, owner and the spans that may be secrets, in order of start and kind."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = F.sort_array(F.concat(*[_spans(text, n, kind) for n, kind in enumerate(KINDS)]))
    return with_row_key(docs).select(ROW_KEY, F.col(id_col).cast("long").alias("doc_id"), F.col(owner_col).cast("string").alias("owner"), spans.alias("spans"))


def value_owners(candidates: DataFrame) -> DataFrame:
    """Per value: the distinct documents and distinct owners that hold it; unknown owners count as one."""
    held = (candidates.select(ROW_KEY, F.coalesce("owner", F.lit("")).alias("owner"), F.explode("spans.value_hash").alias("value_hash"))
            .groupBy("value_hash", "owner", ROW_KEY).agg(F.lit(1).alias("one")))
    by_owner = held.groupBy("value_hash", "owner").agg(F.count("one").alias("documents"))
    return by_owner.groupBy("value_hash").agg(F.sum("documents").alias("n_documents"), F.count("owner").alias("n_owners"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def scan_secrets(docs: DataFrame, example_owners: int = 2, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source") -> DataFrame:
    """One row per document with its secrets, and how many look live or like copied examples.

    A value held by ``example_owners`` owners or more is an example.  A null
    text counts as empty and has no secrets.  Rows that repeat an id, or
    have none, each give a row.  Other columns are ignored.  The time grows with the
    number of matches, also within one very long text.  An empty table gives an
    empty result.
    """
    candidates = store(find_candidates(docs, id_col, text_col, owner_col), "secret-candidates")
    owners = value_owners(candidates).select("value_hash", (F.col("n_owners") >= example_owners).alias("example"))
    held = candidates.select(ROW_KEY, F.inline("spans")).join(owners, "value_hash")
    judged = held.groupBy(ROW_KEY).agg(F.sort_array(F.collect_list(F.struct("start", "kind_order", "end", "kind", "example"))).alias("spans"))
    counts = [_number(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kept = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS) | ~s["example"])
    examples = F.size(F.filter("spans", lambda s: s["example"])).cast("long")
    none = F.array().cast("array<struct<start int, kind_order int, end int, kind string, example boolean>>")
    return (candidates.drop("spans").join(judged, ROW_KEY, "left").withColumn("spans", F.coalesce("spans", none)).select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(kept).alias("spans"),
        (F.size("spans") - examples).alias("n_live"), examples.alias("n_examples")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents; a document's source is its owner."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
