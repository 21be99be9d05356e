"""Groups spelling variants: words that differ from a far more frequent one by a single edit.

Words one edit apart have nearly the same letters, so each word is described by how many
of its letters fall in each of ``GROUPS`` letter groups. These vectors form a trie with one
level per group. A search walks it depth first and may spend one surplus and one deficit
letter: an inserted letter is a surplus, a deleted one a deficit, a replaced one both.
Only the words of the leaves it reaches are compared letter by letter.

The length and the first levels of the trie name its branches. Spark sends every word to its
own branch and to those that the budget lets it search, and each branch is searched in a task.
Branches with more than ``BRANCH`` words are dealt to several tasks, so none grows with the data.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch
from paddock.llm.text import lower_ascii, table

LETTERS = r"A-Za-zÀ-ÿ"
#: Letter groups, told by the code point's remainder; those with frequent letters come first.
GROUPS = 12
LEVELS = (5, 2, 8, 3, 1, 6, 9, 7, 4, 0, 10, 11)
#: Levels that name a branch, and the words that one task takes of it at most.
TOP, BRANCH = 3, 20_000
#: Letters compared at once.
COMPARED = 4_000_000
#: How much more frequent a word must be than its variant.
FACTOR = 10


def _letters_in(word: Column, group: int) -> Column:
    """How many letters of ``word`` belong to a group; others than Latin ones only count below the top levels."""
    latin = string.ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))
    return F.char_length(word) - F.char_length(F.translate(word, "".join(c for c in latin if ord(c) % GROUPS == group), ""))


def _searched() -> list[tuple[int, ...]]:
    """Steps from a word's branch to those it searches, as (length, letters of each top level).

    Of two words of one length only one searches for the other, so no pair is found twice.
    """
    steps = [tuple(int(i == at) for i in range(TOP)) for at in range(TOP)]
    replaced = [tuple(int(i == a) - int(i == b) for i in range(TOP)) for a, b in combinations(range(TOP), 2)]
    shorter = [tuple(-x for x in step) for step in steps]
    none = (0,) * TOP
    return [(0, *none), *((0, *s) for s in steps + replaced), (-1, *none), *((-1, *s) for s in shorter)]


def _codes(words: pd.Series) -> np.ndarray:
    """Code points of words of one length, one row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _vectors(codes: np.ndarray) -> np.ndarray:
    """Letters per group, in the order of the trie's levels."""
    return np.stack([(codes % GROUPS == group).sum(axis=1) for group in LEVELS], axis=1).astype(np.int32)


def _leaves(tree: np.ndarray, asked: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first, last, searching rows of ``asked``) of every leaf within the budget; ``tree`` is sorted.

    All words descend together: a branch is left once none of them can afford it.
    """
    everyone = np.arange(len(asked))
    stack = [(0, len(tree), 0, everyone, np.zeros(len(asked), np.int32), np.zeros(len(asked), np.int32))]
    while stack:
        first, last, level, rows, surplus, deficit = stack.pop()
        if last - first == 1 and level < GROUPS:
            # One word is left below this node: all remaining levels at once.
            change = tree[first, level:] - asked[rows, level:]
            surplus = surplus + np.maximum(change, 0).sum(axis=1)
            deficit = deficit - np.minimum(change, 0).sum(axis=1)
            rows, level = rows[(surplus <= 1) & (deficit <= 1)], GROUPS
        if not len(rows):
            continue
        if level == GROUPS:
            yield first, last, rows
            continue
        column = tree[first:last, level]
        wanted = asked[rows, level]
        cuts = [0, *(np.flatnonzero(np.diff(column)) + 1), last - first]
        for start, end in zip(cuts, cuts[1:]):
            change = column[start] - wanted
            more, less = surplus + np.maximum(change, 0), deficit - np.minimum(change, 0)
            fits = (more <= 1) & (less <= 1)
            if fits.any():
                stack.append((first + start, first + end, level + 1, rows[fits], more[fits], less[fits]))


def _one_edit(longer: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether rows differ by one replaced code point, or by one that ``other`` lacks."""
    if longer.shape[1] == other.shape[1]:
        return (longer != other).sum(axis=1) == 1
    n = other.shape[1]
    if n == 0:
        return np.ones(len(other), bool)
    ahead = np.cumprod(longer[:, :-1] == other, axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    behind = np.cumprod((longer[:, 1:] == other)[:, ::-1], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    return ahead + behind >= n


def _search_branch(branch: pd.DataFrame) -> pd.DataFrame:
    """(word, n, near, near_n) of every pair one edit apart between a branch and the words that search it."""
    found = []
    stored = branch[~branch["asks"]]
    if len(stored):
        codes = _codes(stored["word"])
        vectors = _vectors(codes)
        order = np.lexsort(vectors.T[::-1])
        stored, codes, vectors = stored.iloc[order], codes[order], vectors[order]
        place = {word: i for i, word in enumerate(stored["word"])}
        for _, asking in branch[branch["asks"]].groupby("length"):
            asked = _codes(asking["word"])
            step = max(1, COMPARED // max(1, asked.shape[1]))
            # Words of one branch search each other: they only look at those stored after them.
            after = np.array([place.get(word, -1) if own else -1 for word, own in zip(asking["word"], asking["own"])])
            left, right, waiting = [], [], 0

            def compare() -> None:
                a, b = np.concatenate(left), np.concatenate(right)
                for i in range(0, len(a), step):
                    x, y = a[i:i + step], b[i:i + step]
                    near = _one_edit(asked[x], codes[y])
                    found.append((asking.iloc[x[near]], stored.iloc[y[near]]))

            for first, last, rows in _leaves(vectors, _vectors(asked)):
                # A large leaf is compared in parts.
                part = max(1, step // len(rows))
                for start in range(first, last, part):
                    leaf = np.arange(start, min(last, start + part))
                    x, y = np.repeat(rows, len(leaf)), np.tile(leaf, len(rows))
                    once = y > after[x]
                    x, y = x[once], y[once]
                    left.append(x)
                    right.append(y)
                    waiting += len(x)
                    if waiting >= step:
                        compare()
                        left, right, waiting = [], [], 0
            if waiting:
                compare()
    names = ["word", "n", "near", "near_n"]
    if not found:
        return pd.DataFrame({"word": pd.Series(dtype=str), "n": pd.Series(dtype="int64"), "near": pd.Series(dtype=str), "near_n": pd.Series(dtype="int64")})
    a, b = (pd.concat([pair[side] for pair in found])[["word", "n"]].reset_index(drop=True) for side in (0, 1))
    pairs = pd.concat([a, b], axis=1)
    pairs.columns = names
    turned = pd.concat([b, a], axis=1)
    turned.columns = names
    return pd.concat([pairs, turned])


def near_words(words: DataFrame, most: int = BRANCH) -> DataFrame:
    """(word, n, near, near_n): every ordered pair of ``words`` (word, n) one edit apart.

    ``words`` holds each word once. NULL and empty words are near to none. Words of any length are
    compared whole; a task takes ``most`` words of a branch, and fewer of very long ones.
    """
    def place(length: Column, tops: list[Column]) -> Column:
        return F.concat_ws(".", length, *tops)

    length = F.char_length("word")
    known = words.where("word <> ''").select("word", "n", length.alias("length"), F.array(*(_letters_in(F.col("word"), g) for g in LEVELS[:TOP])).alias("tops"))
    tops = [F.get("tops", F.lit(i)) for i in range(TOP)]
    stored = known.select(place(F.col("length"), tops).alias("branch"), "word", "n", "length")
    steps = F.array(*(F.struct(
        place(F.col("length") + step[0], [top + x for top, x in zip(tops, step[1:])]).alias("branch"), F.lit(not any(step)).alias("own")) for step in _searched()))
    asking = known.select(F.explode(steps).alias("step"), "word", "n", "length").select("step.*", "word", "n", "length")
    # Words of a branch too large for one task are dealt to parts, and every part meets every part of those that search.
    room = F.greatest(F.lit(1), F.least(F.lit(most), F.lit(COMPARED) / F.first("length"))).cast("int")
    parts = stored.groupBy("branch").agg(F.ceil(F.count("*") / room).cast("int").alias("parts"))
    asking = asking.join(parts, "branch")
    stored = stored.join(parts, "branch")
    own_part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    held = stored.select("branch", own_part.alias("part"), every.alias("asking_part"), "word", "n", "length", F.lit(False).alias("own"), F.lit(False).alias("asks"))
    seeking = asking.select("branch", every.alias("part"), own_part.alias("asking_part"), "word", "n", "length", "own", F.lit(True).alias("asks"))
    # Two parts of one branch need to meet once only.
    rows = held.unionByName(seeking.where("NOT own OR asking_part <= part"))
    return rows.groupBy("branch", "part", "asking_part").applyInPandas(_search_branch, "word string, n long, near string, near_n long")


def group_variants(words: DataFrame, factor: int = FACTOR) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every row of ``words`` (word, n).

    A word's form is its most frequent near word (ties: the smallest), if that is at least
    ``factor`` times as frequent; its root is where following forms ends.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    words = scratch.save(words.select("word", "n"))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    chosen = -F.col("best.rank") >= factor * F.col("n")
    grouped = scratch.save(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.rank")).alias("form_n")))
    # Counts rise by the factor with every form, so chains are short; each turn doubles the distance covered.
    roots = grouped.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    longest, reach = (grouped.agg(F.max("n")).first()[0] or 1), 1
    while factor ** reach <= longest:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = scratch.save(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        reach *= 2
    return grouped.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def letter_runs(docs: DataFrame, least: int) -> DataFrame:
    """(doc_id, run): runs of at least ``least`` Latin letters, A to Z in lower case; none for NULL texts."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least},}}+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", lower_ascii(F.col("run")).alias("run"))


def misspell(runs: DataFrame, one_in: int = 31) -> DataFrame:
    """(word): the runs, one in ``one_in`` of them with a letter left out, so that there are variants to find.

    Which run of which document loses which letter follows from a checksum of both.
    """
    picked = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("run")))
    at = (F.col("picked") % F.char_length("run")).cast("int")
    left_out = F.concat(F.left("run", at), F.substr("run", at + 2, F.char_length("run")))
    return runs.withColumn("picked", picked).select(F.when(F.col("picked") % one_in == 0, left_out).otherwise(F.col("run")).alias("word"))


def document_words(spark: SparkSession, tables_dir: str, shortest: int = 7, rarest: int = 2) -> DataFrame:
    """Every word of the documents with its more frequent form, its root and how many words are near.

    Words have ``shortest`` letters and ``rarest`` occurrences at least, after ``misspell``.
    """
    words = misspell(letter_runs(table(spark, tables_dir, "documents"), shortest))
    counted = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= rarest)
    return group_variants(counted).select("word", "form", "root", "n", "n_near", "form_n")
