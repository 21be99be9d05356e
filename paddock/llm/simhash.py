"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A 64-bit fingerprint is cut into three segments. Two fingerprints at four or
fewer differing bits differ in at most two bits over some pair of segments. Each
segment is decoded to the indices of the codewords of the binary Golay code within
distance four: one codeword within three, and at times five more at exactly four.
Pairs of indices, at most one of them from distance four, are the keys: there is a
point halfway between any two such fingerprints whose nearest codewords both share.
Fingerprints that meet under a key are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.scratch import Scratch
from paddock.llm.text import table

MAX_BITS = 4
#: First bit and width of each segment; a codeword has 23 bits, missing ones are zero.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: Fingerprints under one key that a task compares at once with as many others.
BLOCK = 2048


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the XXH64 hashes (seed 42) of a text's word shingles, repeats included."""
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    parts = map(slice, starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, parts), repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        octets = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


@lru_cache(1)
def _near_errors() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the one error of weight at most 3, and the errors of weight 4 (-1: none)."""
    first, more = np.zeros(2048, np.int64), [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            if weight < 4:
                first[_syndrome(np.array([error]))[0]] = error
            else:
                more[_syndrome(np.array([error]))[0]].append(error)
    width = max(map(len, more))
    return first, np.array([x + [-1] * (width - len(x)) for x in more])


def _syndrome(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, row) pairs: two fingerprints at most ``MAX_BITS`` apart share a key."""
    first, more = _near_errors()
    best, others = [], []
    for start, width in SEGMENTS:
        segment = (prints >> np.uint64(start)).astype(np.int64) & ((1 << width) - 1)
        syndrome = _syndrome(segment)
        best.append((segment ^ first[syndrome]) >> 11)
        errors = more[syndrome]
        others.append(np.where(errors < 0, -1, (segment[:, None] ^ errors) >> 11))
    keys, rows = [], []
    every = np.arange(len(prints))
    for pair, (a, b) in enumerate(combinations(range(3), 2)):
        index = [(best[a], best[b], every)]
        for i in range(others[a].shape[1]):
            index += [(others[a][:, i], best[b], every), (best[a], others[b][:, i], every)]
        for x, y, row in index:
            found = (x >= 0) & (y >= 0)
            keys.append(((pair << 24) | (x << 12) | y)[found])
            rows.append(row[found])
    return np.concatenate(keys), np.concatenate(rows)


def _spanning_links(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that span each group's components; rows come sorted by group."""
    low, high, apart = [], [], 1
    at = np.arange(len(group) - 1)
    while len(at := at[at + apart < len(group)]) and len(at := at[group[at] == group[at + apart]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + apart]) <= max_bits]
        low.append(near)
        high.append(near + apart)
        apart += 1
    if not low:
        return at, at
    low, high = np.concatenate(low), np.concatenate(high)
    label = np.arange(len(group))
    while True:
        least = np.minimum(label[low], label[high])
        before = label.copy()
        np.minimum.at(label, low, least)
        np.minimum.at(label, high, least)
        label = label[label]
        if (label == before).all():
            break
    joined = np.flatnonzero(label != np.arange(len(group)))
    return joined, label[joined]


def _fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, fingerprint long")


def _keys(prints: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            keys, rows = golay_keys(values.view(np.uint64))
            yield pd.DataFrame({"key": keys, "fingerprint": values[rows]})

    return prints.select("fingerprint").mapInPandas(run, "key long, fingerprint long")


def _links(keys: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that share a key, as few as keep them connected.

    A key with more than ``BLOCK`` fingerprints is dealt to blocks, and every pair
    of its blocks is compared on its own, so no task holds a whole large group.
    """
    crowded = keys.groupBy("key").count().where(F.col("count") > BLOCK)
    n = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("n")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("n") - 1), lambda x: F.least(x, F.col("own")) * F.col("n") + F.greatest(x, F.col("own"))
    )
    dealt = (
        keys.join(crowded, "key", "left").withColumn("n", n).withColumn("own", own)
        .select("key", "fingerprint", F.explode(pairs).alias("pair"))
        .repartition("key", "pair").sortWithinPartitions("key", "pair", "fingerprint")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (held["key"] == held["key"].iat[-1]) & (held["pair"] == held["pair"].iat[-1])
            yield link(held[~last])
            held = held[last]
        if held is not None:
            yield link(held)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        key, pair = rows["key"].to_numpy(np.int64), rows["pair"].to_numpy(np.int64)
        group = np.cumsum(np.concatenate(([0], (np.diff(key) != 0) | (np.diff(pair) != 0)))) if len(rows) else key
        prints = rows["fingerprint"].to_numpy(np.int64)
        a, b = _spanning_links(group, prints.view(np.uint64), max_bits)
        return pd.DataFrame({"a": prints[a], "b": prints[b]})

    return dealt.mapInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text, ...).

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id reachable over links. Texts without words,
    NULL among them, have fingerprint zero. A component without any id gets NULL.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    scratch = Scratch(docs.sparkSession, "simhash")
    printed = scratch.save(_fingerprints(docs, shingle))
    prints = scratch.save(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    keys = scratch.save(_keys(prints))
    roots = components(_links(keys, max_bits), scratch)
    rooted = scratch.save(
        prints.join(roots, prints["fingerprint"] == roots["node"], "left")
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    )
    named = scratch.save(rooted.groupBy("root").agg(F.min("first").alias("component_id")))
    classes = scratch.save(rooted.join(named, "root").select("fingerprint", "component_id"))
    return printed.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group: the one with the smallest doc_id. Rows without an id stay."""
    found = near_duplicates(docs, shingle, max_bits)
    copies = found.where(F.col("doc_id") > F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.withColumn("fingerprint", digits)
