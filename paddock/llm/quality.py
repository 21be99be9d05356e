"""Heuristic quality rules for documents, compiled into one projection.

Each rule is a row of a threshold table: a measured ratio and the range it must
lie in. The table becomes one Spark expression over a few counts of the text,
so adding a rule adds no pass over the data and no user function.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.text import bind, lines, stripped, table, words

SYMBOLS = "[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and as at by for from have in is it of on that the this to was were with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au aux avec dans de des du elle en est et il la le les ne par pas pour que qui sur un une "
    "al como con del el es las lo los no para por se su una y"
).split()


class Rule(NamedTuple):
    """A measure of the text and the closed range in which a text is kept."""

    measure: str
    least: float
    most: float


#: Limits in the manner of published web-corpus filters.
RULES = (
    Rule("n_words", 50, float("inf")),
    Rule("mean_word_length", 2, 15),
    Rule("symbols_per_word", 0, 0.3),
    Rule("stop_word_share", 0.02, 1),
    Rule("duplicate_line_share", 0, 0.5),
)


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Windows are told apart by 64-bit hashes, compared within one text only, where
    two different windows practically never share one.
    """

    def covered(starts: Column) -> Column:
        """Words under windows at these sorted starts, each word counted once."""
        step = F.aggregate(
            starts,
            F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")),
        )
        return step["n"].cast("long")

    def repeats(order: Column) -> Column:
        """Starts whose window equals the one before or after it in sorted order."""
        same = F.zip_with(
            order,
            F.slice(order, F.lit(2), F.greatest(F.size(order) - 1, F.lit(0))),
            lambda x, y: F.when(x["w"] == y["w"], F.array(x["i"], y["i"])),
        )
        return F.sort_array(F.array_distinct(F.flatten(F.filter(same, lambda x: x.isNotNull()))))

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - 3)
        return F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(
            bind(placed, lambda order: covered(repeats(order)))
        )

    return F.when(F.size(tokens) < 4, F.lit(0).cast("long")).otherwise(bind(windows(tokens), count))


def counted(text: Column) -> Column:
    """A struct of counts over the whole text; NULL counts as an empty text.

    All of it is one expression that splits the text once, so it may stand in a filter.
    """

    def counts(tokens: Column, full: Column) -> Column:
        found = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS)),
            "n_lines": F.size(full),
            "n_dup_lines": F.size(full) - F.size(F.array_distinct(full)),
            "n_repeat_words": repeated_words(tokens),
            "n_stop_words": F.size(F.filter(tokens, lambda w: F.lower(w).isin(STOP_WORDS))),
        }
        return F.struct(*(c.cast("long").alias(name) for name, c in found.items()))

    full = F.filter(lines(text), lambda line: stripped(line) != "")
    return bind(words(text), lambda tokens: bind(full, lambda full: counts(tokens, full)))


def verdict(c: Column, rules: tuple[Rule, ...] = RULES) -> tuple[Column, Column]:
    """(base_failed, kept) of the counts: the base limits alone, and with every rule."""
    n = F.greatest(c["n_words"], F.lit(1))
    measures = {
        "n_words": c["n_words"],
        "mean_word_length": c["word_chars"] / n,
        "symbols_per_word": c["n_symbols"] / n,
        "stop_word_share": c["n_stop_words"] / n,
        "duplicate_line_share": c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1)),
    }
    base_failed = (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
    kept = ~base_failed
    for rule in rules:
        kept = kept & (measures[rule.measure] >= rule.least)
        if rule.most != float("inf"):
            kept = kept & (measures[rule.measure] <= rule.most)
    return base_failed, kept


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` (text, ...) whose text passes every rule, columns unchanged.

    Documents with NULL text are measured as empty ones and go.
    """
    return docs.where(bind(counted(docs["text"]), lambda c: verdict(c, rules)[1]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document.

    Documents with NULL text are measured as empty ones and fail.
    """
    found = table(spark, tables_dir, "documents").select("doc_id", counted(F.col("text")).alias("quality"))
    base_failed, kept = verdict(F.col("quality"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return found.select(
        "doc_id", *(F.col("quality")[n].alias(n) for n in names), base_failed.alias("base_failed"), kept.alias("kept")
    )
