"""Removal of long lines that many documents share.

Line hashes are kept in sorted runs on levels, like a log-structured store.
Documents arrive in batches, newest first. A batch's hashes are merge-anti-joined
with the runs, which drops lines whose fate is already settled, and the rest is
added as a run of its own. Full levels are compacted into one run of the next.
All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch
from paddock.llm.text import bind, lines, lower_ascii, stripped, table

KEY = ("h1", "h2")


class LineRuns:
    """Levelled sorted runs of (line hash, documents seen, newest document).

    ``add`` takes batches from the newest document to the oldest, so the first
    run that names a line also names the document that keeps it.
    """

    def __init__(self, scratch: Scratch, min_docs: int, fan_out: int = 3):
        self.scratch, self.min_docs, self.fan_out = scratch, min_docs, fan_out
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, occurrences: DataFrame) -> None:
        """Add one batch: rows (h1, h2, doc_id), repeats allowed."""
        seen = (
            occurrences.groupBy(*KEY, "doc_id").agg(F.lit(1).alias("one"))
            .groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        )
        if any(self.levels):
            settled = self._merged().where(F.col("docs") >= self.min_docs)
            seen = seen.join(settled, [*KEY], "left_anti")
        self._store(seen, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self.scratch.save(run.sortWithinPartitions(*KEY)))
        if len(self.levels[level]) == self.fan_out:
            full, self.levels[level] = self.levels[level], []
            self._store(self._merge(full), level + 1)

    def _merge(self, runs: list[DataFrame]) -> DataFrame:
        rows = reduce(DataFrame.unionByName, runs)
        return rows.groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def _merged(self) -> DataFrame:
        return self._merge([run for level in self.levels for run in level])

    def frequent(self) -> DataFrame:
        """Lines found in at least ``min_docs`` documents, each with its keeper."""
        return self.scratch.save(self._merged().where(F.col("docs") >= self.min_docs).drop("docs"))


def _long_lines(text: Column, min_chars: int) -> Column:
    """(position, 128-bit hash) of every line whose key has at least ``min_chars`` characters."""

    def hashed(line: Column, position: Column) -> Column:
        bare = stripped(line)
        return F.when(
            F.char_length(bare) >= min_chars,
            bind(lower_ascii(bare), lambda key: F.struct(
                position.alias("at"), F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("line"), key).alias("h2"))),
        )

    return F.filter(F.transform(lines(text), hashed), lambda x: x.isNotNull())


def shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``dropped``: positions of the lines to remove, or NULL.

    A line's key is the line without white space at its ends and with A to Z in
    lower case. A key of at least ``min_chars`` characters found in at least
    ``min_docs`` documents loses all its lines except in the largest doc_id that
    holds it. NULL and empty texts have one empty line. Rows that share a doc_id
    are one document. Documents without an id lose nothing and count for nothing.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    version = F.xxhash64("text")
    found = scratch.save(
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", version.alias("version"), F.explode(_long_lines(F.col("text"), min_chars)).alias("line"))
        .select("doc_id", "version", "line.*")
    )
    runs = LineRuns(scratch, min_docs)
    cuts = found.select(F.percentile_approx("doc_id", [i / batches for i in range(batches)], 1000)).first()[0] or []
    upper = None
    for cut in sorted({*cuts[1:]}, reverse=True) + [None]:
        batch = found if cut is None else found.where(F.col("doc_id") >= cut)
        runs.add(batch if upper is None else batch.where(F.col("doc_id") < upper))
        upper = cut
    dropped = (
        found.join(runs.frequent(), [*KEY]).where(F.col("doc_id") < F.col("keeper"))
        .groupBy("doc_id", "version").agg(F.collect_set("at").alias("dropped"))
    )
    keyed = docs.withColumn("_version", version)
    same = (keyed["doc_id"] == dropped["doc_id"]) & (keyed["_version"] == dropped["version"])
    return keyed.join(dropped.hint("shuffle_hash"), same, "left").select(*(docs[c] for c in docs.columns), "dropped")


def kept_text(text: Column, dropped: Column) -> Column:
    """The text without the lines at the ``dropped`` positions."""

    def rest(parts: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), dropped)
        return F.array_join(F.transform(places, lambda i: F.get(parts, i)), "\n")

    return F.when(dropped.isNull(), F.coalesce(text, F.lit(""))).otherwise(bind(lines(text), rest))


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """Documents without their shared lines; ``n_chars`` follows the new text.

    ``docs`` may have further columns of any name; they stay.
    """
    others = F.struct(*(docs[c] for c in docs.columns if c not in ("doc_id", "text", "n_chars")))
    found = shared_lines(docs.select("doc_id", "text", others.alias("others")))
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept_text(F.col("text"), F.col("dropped")))
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return found.withColumn("text", text).select(*(own.get(c, F.col("others")[c]).alias(c) for c in docs.columns))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the digest of the text that stays."""
    found = shared_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = kept_text(F.col("text"), F.col("dropped"))
    return found.select(
        "doc_id",
        F.size(lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )
