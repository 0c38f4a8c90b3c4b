"""Quality rules as a ledger: every rule is evaluated once and its failure kept as one bit.

The ledger holds the measurements and a bitmask per document.  A policy is a
versioned list of rules, so applying another version, or asking what a rule
contributes, reads the ledger and never the texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import let, read_table

SPACE = r"[\x20\x09-\x0D]+"

# Each rule's bit, in order, and when a document with measurements m fails it.
RULES = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > 2 * m["n_words"],
    "exclamations": lambda m: 10 * m["n_exclamations"] > 3 * m["n_words"],
    "repeated_lines": lambda m: 10 * m["n_dup_lines"] > 5 * m["n_lines"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
}
BASE_RULES = ["few_words", "repeated_words"]
POLICIES = {
    "v1": BASE_RULES,
    "v2": [*BASE_RULES, "symbols", "exclamations", "repeated_lines", "word_length"],
}


def policy_mask(rules: list[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _count_of(text: Column, characters: str) -> Column:
    """Occurrences of single-byte characters."""
    return sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters),
               F.lit(0)).cast("long")


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more."""
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - 2),
                           lambda i: F.xxhash64(F.get(w, i - 1), F.get(w, i), F.get(w, i + 1)))

    def covered(hashes: Column) -> Column:
        # Sorted by hash, a repeated window stands beside its copies.  Its
        # words count up to the next repeated window, three at most.
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        marked = let(placed, lambda p: F.transform(p, lambda x, k: F.when(
            (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"]), x["i"])))
        starts = F.sort_array(F.array_compact(marked))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - x, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    def repeated(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(covered(hashes))

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(windows(words), repeated))


def _measures(text: Column) -> Column:
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\n\x0b\f\r")) != "")
    return let(words, lambda w: let(lines, lambda ln: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _count_of(text, "#*$%&|<>").alias("n_symbols"),
        (F.size(ln) - F.size(F.array_distinct(ln))).cast("long").alias("n_dup_lines"),
        _repeat_words(w).alias("n_repeat_words"),
        _count_of(text, "!").alias("n_exclamations"),
        F.size(ln).cast("long").alias("n_lines"))))


def quality_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with two columns more: ``measures`` (a struct) and ``failed_rules`` (bit n: rule n of RULES).

    A null text has no words, and very long ones are read whole.  An empty
    table gives an empty result.  Every row gets its own verdict, repeated rows
    too.  A column of ``docs`` that has one of these names is replaced.
    """
    def failed(m: Column) -> Column:
        bits = [F.when(fails(m), 1 << bit).otherwise(0) for bit, fails in enumerate(RULES.values())]
        return reduce(Column.bitwiseOR, bits)

    measures = _measures(F.coalesce(F.col(text_col), F.lit("")))
    ledger = let(measures, lambda m: F.struct(m.alias("measures"), failed(m).alias("failed_rules")))
    kept = [f"doc.`{name}`" for name in docs.columns if name not in ("measures", "failed_rules")]
    return docs.select(F.struct("*").alias("doc"), ledger.alias("ledger")).select(*kept, "ledger.measures", "ledger.failed_rules")


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a version of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that would pass without it."""
    mask = policy_mask(POLICIES[policy])
    totals = [F.struct(F.lit(rule).alias("rule"),
                       F.count_if(F.col("failed_rules").bitwiseAND(F.lit(policy_mask([rule]))) != 0).alias("n_failed"),
                       F.count_if(F.col("failed_rules").bitwiseAND(F.lit(mask)) == policy_mask([rule])).alias("n_only_this"))
              for rule in POLICIES[policy]]
    return ledger.agg(F.array(*totals).alias("rules")).select(F.inline("rules"))


def passing_documents(docs: DataFrame, policy: str = "v2", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the policy, with all their columns."""
    verdicts = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    return quality_ledger(verdicts).filter(passes(policy)).select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = policy_mask(BASE_RULES)
    return ledger.select("doc_id", "measures.*", (F.col("failed_rules").bitwiseAND(F.lit(base)) != 0).alias("base_failed"),
                         passes("v2").alias("kept"), "failed_rules")
