"""Mixing sources to target weights by balanced sampling with the cube method.

A source whose target is r times its size takes every document floor(r) times, and
once more with probability r - floor(r). The extra copies are drawn by the cube
method: probabilities move along directions that keep both the number of documents
and the number of words, until each is 0 or 1. Blocks of documents are balanced in
parallel; the few probabilities a block leaves open go on to the next level, and
what is open at the last level is settled as near to the word total as possible.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch
from paddock.llm.text import WHITE_CLASS, table

WEIGHTS = (3, 1, 2)
#: Documents balanced together; a source with more is dealt to several blocks.
BLOCK = 2_000
EDGE = 1e-9
#: Documents kept for the landing besides the two at most that the flight leaves open.
SPARE = 10


def targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Words each source should give: by weight, and at most ``most`` times its size.

    Sources take the weights in turn by code point, NULL last. What a source can't
    give is shared out among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out: dict[str | None, float] = {}
    total, free = share * sum(sizes.values()), set(order)
    while free:
        rest = total - sum(out.values())
        scale = rest / sum(weight[s] for s in free)
        full = {s for s in free if scale * weight[s] > most * sizes[s]}
        out |= {s: float(most * sizes[s]) for s in full} if full else {s: scale * weight[s] for s in free}
        free = free - full if full else set()
    return out


def flight(
    chance: list[float], docs: list[int], words: list[int], moving: list[int], rng: np.random.Generator
) -> list[int]:
    """Move the ``moving`` probabilities to 0 or 1 in place, keeping both totals; returns those left open."""
    held: list[int] = []
    waiting = iter(moving)
    while True:
        while len(held) < 3 and (i := next(waiting, None)) is not None:
            held.append(i)
        if len(held) < 3:
            return held
        (d1, d2, d3), (w1, w2, w3) = (docs[i] for i in held), (words[i] for i in held)
        move = [d2 * w3 - d3 * w2, d3 * w1 - d1 * w3, d1 * w2 - d2 * w1]
        if not any(move):  # equal words per document: any exchange keeps both totals
            move = [d2, -d1, 0]
        up = min((1 - chance[i] if u > 0 else chance[i]) / abs(u) for i, u in zip(held, move) if u)
        down = min((chance[i] if u > 0 else 1 - chance[i]) / abs(u) for i, u in zip(held, move) if u)
        step = up if rng.random() * (up + down) < down else -down
        for i, u in zip(held, move):
            chance[i] += step * u
        held = [i for i in held if EDGE < chance[i] < 1 - EDGE]


def landing(chance: list[float], docs: list[int], words: list[int], still: list[int]) -> None:
    """Settle the open probabilities so that the totals move least, words before documents."""
    choices = np.arange(1 << len(still))[:, None] >> np.arange(len(still)) & 1
    change = choices - np.array([chance[i] for i in still])
    off = [np.abs(change @ np.array([y[i] for i in still], float)) for y in (docs, words)]
    for i, c in zip(still, choices[np.lexsort(off)[0]].tolist()):
        chance[i] = c


UNIT = "doc_id long, source string, size long, n long, chance double, block long"


def _balance(units: DataFrame, last: bool, seed: int) -> DataFrame:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "size"], ignore_index=True)
        name = f"{seed}/{rows['source'].iat[0]}/{rows['block'].iat[0]}"
        chance, docs = rows["chance"].tolist(), rows["n"].tolist()
        words = (rows["size"] * rows["n"]).tolist()
        moving = [i for i, p in enumerate(chance) if EDGE < p < 1 - EDGE]
        spare: list[int] = []
        if last:  # documents of all sizes wait for the landing, so that it can meet the totals closely
            by_size = sorted(moving, key=words.__getitem__)
            spare = by_size[:: len(by_size) // SPARE + 1]
            moving = [i for i in moving if i not in spare]
        still = flight(chance, docs, words, moving, np.random.default_rng(crc32(name.encode()))) + spare
        if last and still:
            landing(chance, docs, words, still)
        return rows.assign(chance=[round(p) if p < EDGE or p > 1 - EDGE else p for p in chance])

    return units.groupBy("source", "block").applyInPandas(run, UNIT)


def copies(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2, seed: int = 7
) -> DataFrame:
    """(doc_id, source, size, n, source_size, target, copies) of the documents (doc_id, text, source).

    ``size`` is the number of words, ``copies`` how often the mix takes the document.
    Rows equal in doc_id, source and size are one unit of ``n`` rows, taken alike.
    The totals of the sources, one row for each weight in use, pass through the driver.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "mix")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(f"{WHITE_CLASS[0]}^{WHITE_CLASS[1:]}+")).cast("long")
    units = scratch.save(docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source", "size").agg(
        F.count("*").alias("n")))
    total = units.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("size"), F.count("*").alias("units"))
    sources = {r["source"]: r for r in total.collect()}
    sizes = {s: r["size"] for s, r in sources.items()}
    goal = targets(sizes, weights, share, most)
    recipe = spark.createDataFrame(
        [(s, sizes[s], goal[s], goal[s] / sizes[s] if sizes[s] else 0.0, -(-r["units"] // BLOCK)) for s, r in sources.items()],
        "name string, source_size long, target double, ratio double, blocks long",
    )

    def planned(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(recipe), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    block = F.pmod(F.xxhash64("doc_id", "size"), F.col("blocks"))
    chance = F.col("ratio") - F.floor("ratio")
    open_units = planned(units).select("doc_id", "source", "size", "n", chance.alias("chance"), block.alias("block"))
    blocks = max([r["units"] for r in sources.values()], default=0) // BLOCK + 1
    done = []
    while True:
        level = scratch.save(_balance(open_units, blocks == 1, seed))
        settled = F.col("chance").isin(0.0, 1.0)
        done.append(level.where(settled))
        if blocks == 1:
            break
        blocks = -(-blocks * 2 // BLOCK) if blocks * 2 > BLOCK else 1
        open_units = level.where(~settled).withColumn("block", F.pmod("block", F.lit(blocks)))
    drawn = done[0]
    for rows in done[1:]:
        drawn = drawn.unionByName(rows)
    taken = (F.floor("ratio") + F.col("chance")).cast("long")
    return planned(drawn).select("doc_id", "source", "size", "n", "source_size", "target", taken.alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mixed documents: each row as often as the mix takes it.

    NULL texts have no words. ``docs`` may have further columns of any name; they stay.
    """
    drawn = copies(docs, weights).where("copies > 0").select("doc_id", "source", "size", "copies")
    rows = docs.select(F.struct("*").alias("row"))
    size = F.regexp_count(F.coalesce("row.text", F.lit("")), F.lit(f"{WHITE_CLASS[0]}^{WHITE_CLASS[1:]}+")).cast("long")
    same = (size == F.col("size")) & F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.source").eqNullSafe(F.col("source"))
    found = rows.join(drawn.hint("shuffle_hash"), same)
    return found.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes of it."""
    drawn = copies(table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    each = drawn.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("n"))))
    return each.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
