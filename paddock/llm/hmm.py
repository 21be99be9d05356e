"""Scoring texts with a hidden Markov language model.

The model's latent states emit words. While the states are trained, frequent words are
symbols of their own and all others fall into classes by their ending. Then one more
Baum-Welch count over all training texts gives every other word its own emissions, kept
in a table with a row for each word. The likelihood of a text is exact: the scaled
forward recursion runs over the whole text, in short runs of tokens whose transfer
matrices are multiplied in order.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch
from paddock.llm.text import lower_ascii, table, words

#: Frequent words with a symbol of their own; together with the rest, symbols fit 16 bits.
FREQUENT = 65_000
CLASSES = 256
OTHER = 2**16 - 1
STATES = 4
#: Parts of the training texts; each round of training counts one.
PARTS = 6
#: Most rounds, and the rise in log10 likelihood per token below which training ends.
ROUNDS, SETTLED = 12, 0.01
#: Tokens in one run, and in one row of packed texts (more if one text has more).
RUN, PACK = 32, 200_000
#: Expected counts of words are summed as whole numbers of this part of one.
UNIT = 1000


@dataclass
class Model:
    """Probabilities of the states before the first token, of moves between states, and of symbols."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def __post_init__(self) -> None:
        peak = self.emit.max(axis=0)
        self.peak_log = np.log10(peak)
        self.relative = np.ascontiguousarray((self.emit / peak).T)


class Runs:
    """Texts of the given sizes cut into runs of up to ``RUN`` tokens, full runs first."""

    def __init__(self, size: np.ndarray):
        per_text = -(-size // RUN)
        text = np.repeat(np.arange(len(size)), per_text)
        place = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        length = np.minimum(size[text] - place * RUN, RUN)
        begin = np.repeat(np.cumsum(size) - size, per_text) + place * RUN
        order = np.argsort(-length, kind="stable")
        #: For each step, the tokens that the runs reach with it.
        self.steps = [begin[order[: int((length > t).sum())]] + t for t in range(RUN)]
        where = np.empty(len(order), np.int64)
        where[order] = np.arange(len(order))
        by_place = np.argsort(place, kind="stable")
        cuts = np.flatnonzero(np.diff(place[by_place])) + 1
        #: For each place in a text: the texts that reach it, and their runs.
        self.places = [(text[p], where[p]) for p in np.split(by_place, cuts)]
        self.texts, self.count = len(size), len(order)

    def transfers(self, move: np.ndarray, likely: np.ndarray) -> np.ndarray:
        k = len(move)
        out = np.tile(np.eye(k), (self.count, 1, 1))
        for tokens in self.steps:
            n = len(tokens)
            moved = (out[:n].reshape(-1, k) @ move).reshape(n, k, k)
            out[:n] = moved * likely[tokens][:, None, :]
        return out

    def forward(self, start: np.ndarray, transfers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities before each run, and each text's log10 likelihood."""
        state = np.tile(start, (self.texts, 1))
        before, log = np.empty((self.count, len(start))), np.zeros(self.texts)
        for text, run in self.places:
            before[run] = state[text]
            after = np.einsum("nk,nkl->nl", state[text], transfers[run])
            total = after.sum(axis=1)
            log[text] += np.log10(total)
            state[text] = after / total[:, None]
        return before, log

    def backward(self, transfers: np.ndarray) -> np.ndarray:
        """Scaled likelihood of what follows each run, by state."""
        k = transfers.shape[1]
        state, after = np.ones((self.texts, k)), np.empty((self.count, k))
        for text, run in reversed(self.places):
            after[run] = state[text]
            earlier = np.einsum("nkl,nl->nk", transfers[run], state[text])
            state[text] = earlier / earlier.max(axis=1, keepdims=True)
        return after


def log10_likelihood(model: Model, texts: list[np.ndarray], own: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Exact log10 probability of each symbol sequence; none may be empty.

    ``own`` holds tokens, numbered through all texts, and for each a factor by state
    that turns the probability of its symbol into that of its word.
    """
    flat, size = np.concatenate(texts), np.array([len(t) for t in texts])
    likely, log = model.relative[flat], model.peak_log[flat]
    if own is not None:
        tokens, factors = own
        exact = likely[tokens] * factors
        peak = exact.max(axis=1)
        likely[tokens] = exact / peak[:, None]
        log[tokens] += np.log10(peak)
    runs = Runs(size)
    _, found = runs.forward(model.start, runs.transfers(model.move, likely))
    return found + np.add.reduceat(log, np.cumsum(size) - size)


@dataclass
class Expected:
    """What Baum-Welch expects of some texts: each token's states, moves, first states; and their log10 likelihood."""

    shares: np.ndarray
    move: np.ndarray
    start: np.ndarray
    log: float


def expected(model: Model, flat: np.ndarray, size: np.ndarray) -> Expected:
    """Expected states of the texts of these sizes, whose symbols are ``flat``."""
    k = len(model.start)
    runs, likely = Runs(size), model.relative[flat]
    transfers = runs.transfers(model.move, likely)
    (before, log), late = runs.forward(model.start, transfers), runs.backward(transfers)
    before, late = before.astype(np.float32), late.astype(np.float32)
    move, likely = model.move.astype(np.float32), likely.astype(np.float32)
    state, states, totals = before.copy(), [before], []
    for tokens in runs.steps:
        n = len(tokens)
        now = (state[:n] @ move) * likely[tokens]
        totals.append(now.sum(axis=1, keepdims=True))
        state[:n] = now / totals[-1]
        states.append(state[:n].copy())
    shares, moves = np.empty((len(flat), k), np.float32), np.zeros((k, k))
    for t in range(RUN - 1, -1, -1):
        tokens = runs.steps[t]
        n = len(tokens)
        both = states[t + 1] * late[:n]
        total = both.sum(axis=1, keepdims=True)
        shares[tokens] = both / total
        ahead = likely[tokens] * late[:n]
        moves += model.move * ((states[t][:n] / (total * totals[t])).T @ ahead)
        late[:n] = ahead @ move.T
        late[:n] /= late[:n].max(axis=1, keepdims=True)
    first = runs.places[0][1]
    begun = before[first] * late[first]
    start = (begun / begun.sum(axis=1, keepdims=True)).sum(axis=0)
    return Expected(shares, moves, start, log.sum() + model.peak_log[flat].sum())


def by_state(labels: np.ndarray, shares: np.ndarray, size: int) -> np.ndarray:
    """Summed shares of each label, a column for each state."""
    return np.stack([np.bincount(labels, column, size) for column in shares.T], axis=1)


class Vocabulary:
    """Symbols of words: frequent ones, the end of a text, and classes for all others."""

    def __init__(self, frequent: list[tuple[bytes, int]], class_sizes: dict[int, int]):
        self.symbol = {word: i for i, (word, _) in enumerate(frequent)}
        self.count = np.array([n for _, n in frequent], float)
        self.end = len(frequent)
        self.size = self.end + 1 + CLASSES
        #: log10 of training tokens plus words plus one, for each class.
        self.class_log = np.log10([class_sizes.get(c, 0) + 1.0 for c in range(CLASSES)])

    def encode(self, tokens: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
        """Symbols of the tokens and the end, and the tokens that only have a class."""
        found = np.fromiter(map(self.symbol.get, tokens, repeat(OTHER)), np.uint16, len(tokens))
        places = np.flatnonzero(found == OTHER)
        rare = [tokens[i] for i in places.tolist()]
        found[places] = [self.end + 1 + crc32(t[-2:]) % CLASSES for t in rare]
        return np.append(found, np.uint16(self.end)), rare


def tokens_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()  # on bytes, both touch ASCII only


def packed(known: Vocabulary, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of one part as symbols, about ``PACK`` tokens a row, with a list of the words that only have a class."""
    number = TaskContext.get().partitionId() << 36
    waiting: dict[int, list] = defaultdict(list)
    tokens: Counter[int] = Counter()

    def row(part: int) -> pd.DataFrame:
        nonlocal number
        number += 1
        ids, symbols, rare = zip(*waiting.pop(part))
        del tokens[part]
        slots: dict[bytes, int] = {}
        slot = [slots.setdefault(word, len(slots)) for words in rare for word in words]
        return pd.DataFrame({
            "pack": [number], "part": part, "doc_ids": [list(ids)], "words": [list(slots)],
            "sizes": np.array(list(map(len, symbols)), np.int64).tobytes(),
            "symbols": np.concatenate(symbols).tobytes(), "slots": np.array(slot, np.int32).tobytes()})

    for batch in batches:
        for doc_id, text, part in zip(batch["doc_id"], batch["text"], batch["part"]):
            coded = known.encode(tokens_of(text))
            waiting[part].append((int(doc_id) if doc_id else None, *coded))
            tokens[part] += len(coded[0])
            if tokens[part] >= PACK:
                yield row(part)
    for part in list(waiting):
        yield row(part)


PACKED = "pack long, part int, doc_ids array<long>, words array<binary>, sizes binary, symbols binary, slots binary"


def _train(packs: DataFrame, frequency: np.ndarray, states: int, rounds: int, settled: float) -> Model:
    """Fit the model to the packed texts; only summed counts reach the driver, a row per symbol.

    Training is incremental: a round counts one part of the texts under the model so
    far, and the next model comes from the newest counts of every part. It ends once a
    part's likelihood has hardly risen since its last round.
    """
    symbols = len(frequency)
    rng = np.random.default_rng(7)
    emit = frequency * rng.uniform(0.5, 1.5, (states, symbols))
    move = np.full((states, states), 0.05 / max(states - 1, 1))
    np.fill_diagonal(move, 0.95)
    model = Model(np.full(states, 1 / states), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))
    columns = [f"s{i}" for i in range(states)]
    latest: dict[int, np.ndarray] = {}
    reached: dict[int, float] = {}
    for turn in range(rounds):
        part = turn % PARTS

        def count(batches: Iterator[pd.DataFrame], model: Model = model) -> Iterator[pd.DataFrame]:
            total = np.zeros((symbols + states + 2, states))
            for batch in batches:
                for flat, size in zip(batch["symbols"], batch["sizes"]):
                    flat = np.frombuffer(flat, np.uint16)
                    found = expected(model, flat, np.frombuffer(size, np.int64))
                    total[:symbols] += by_state(flat, found.shares, symbols)
                    total[symbols:-2] += found.move
                    total[-2] += found.start
                    total[-1] += found.log
            rows = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame(total[rows], columns=columns).assign(row=rows)

        schema = ", ".join([*(f"{c} double" for c in columns), "row long"])
        texts = packs.where(F.col("part") == part).select("symbols", "sizes")
        summed = texts.mapInPandas(count, schema).groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
        if summed.empty:
            continue  # few texts leave some parts empty
        counts = np.zeros((symbols + states + 2, states))
        counts[summed["row"].to_numpy(np.int64)] = summed[columns].to_numpy()
        latest[part] = counts
        now = counts[-1, 0] / counts[:symbols].sum()
        if now - reached.get(part, -np.inf) < settled:
            break
        reached[part] = now
        counts = sum(latest.values())
        emit = counts[:symbols].T + 0.5 * frequency
        move, start = counts[symbols:-2] + 1, counts[-2] + 1
        model = Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))
    return model


def word_counts(packs: DataFrame, model: Model, end: int) -> DataFrame:
    """(word, n, s0, s1, ...): how often the packed texts hold each word that only has a class, and in which states.

    ``end`` is the symbol of a text's end; classes follow it. States are in parts of ``UNIT``.
    """
    columns = [f"s{i}" for i in range(len(model.start))]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for flat, size, slots, words in zip(batch["symbols"], batch["sizes"], batch["slots"], batch["words"]):
                flat, slots = np.frombuffer(flat, np.uint16), np.frombuffer(slots, np.int32)
                shares = expected(model, flat, np.frombuffer(size, np.int64)).shares[flat > end]
                sums = np.rint(by_state(slots, shares, len(words)) * UNIT).astype(np.int64)
                yield pd.DataFrame(sums, columns=columns).assign(word=words, n=np.bincount(slots, minlength=len(words)))

    schema = ", ".join([*(f"{c} long" for c in columns), "word binary, n long"])
    found = packs.select("symbols", "sizes", "slots", "words").mapInPandas(count, schema)
    return found.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", *columns)))


def score(
    docs: DataFrame, held_out: int = 2, folds: int = 7, states: int = STATES, rounds: int = ROUNDS, settled: float = SETTLED,
) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text) under a model of those not held out.

    A document is held out if crc32 of its doc_id as text leaves ``held_out`` modulo
    ``folds``; NULL ids count as an empty text. ``base_score`` is the add-one unigram
    score, ``score`` the model's log10 probability. NULL texts hold just the end. Texts of
    any length are scored whole, each within one task. The states are trained for up to
    ``rounds`` rounds, or until a round adds less than ``settled`` to the log10 likelihood
    of a token.
    """
    scratch = Scratch(docs.sparkSession, "hmm")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds
    docs = docs.select("doc_id", "text", (fold == held_out).alias("held_out"))
    learned = docs.where(~F.col("held_out"))
    spoken = learned.select(F.explode(words(F.col("text"))).alias("word"))
    word = lower_ascii(F.col("word")).cast("binary").alias("word")
    counts = scratch.save(spoken.select(word).groupBy("word").agg(F.count("*").alias("n")))
    texts = learned.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + texts, distinct + bool(texts)
    # How common words are, in steps of 1/64 of a logarithm: a few thousand steps whatever the corpus.
    level = F.floor(F.log("n") * 64)
    steps = dict(counts.groupBy(level.alias("level")).agg(F.count("*")).collect())
    room, least = FREQUENT, max(steps, default=0) + 1
    for step in sorted(steps, reverse=True):
        room -= steps[step]
        if room < 0:
            break
        least = step
    frequent = [(bytes(r["word"]), r["n"]) for r in counts.where(level >= least).orderBy(F.desc("n"), "word").collect()]
    kind = (F.crc32(F.substring("word", -2, 2)) % CLASSES).cast("int").alias("kind")
    classes = counts.where(level < least).groupBy(kind).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    known = Vocabulary(frequent, {r["kind"]: r["n"] + r["words"] for r in classes})
    frequency = np.full(known.size, 0.5)
    frequency[: known.end] += known.count
    frequency[known.end] += texts
    for r in classes:
        frequency[known.end + 1 + r["kind"]] += r["n"]

    part = F.when(F.col("held_out"), -1).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).cast("int").alias("part")
    texts_in = docs.select(F.col("doc_id").cast("string"), "text", part)  # pandas would make NULL ids floats
    packs = scratch.save(texts_in.mapInPandas(partial(packed, known), PACKED))
    trained = packs.where("part >= 0")
    model = _train(trained, frequency / frequency.sum(), states, rounds, settled)

    own = scratch.save(word_counts(trained, model, known.end))
    columns = [f"s{i}" for i in range(states)]
    #: By class: how many of its words' tokens stand for one expected in each state.
    scale = np.ones((CLASSES, states))
    for r in own.groupBy(kind).agg(*(F.sum(c).alias(c) for c in ("n", *columns))).collect():
        scale[r["kind"]] = r["n"] / np.maximum([r[c] for c in columns], 1)
    base_log = np.log10(np.append(known.count, texts) + 1)
    smooth = np.log10(total + distinct + 1)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pack = {name: batch.column(name)[row] for name in batch.schema.names}
                size = np.frombuffer(pack["sizes"].as_py(), np.int64)
                flat = np.frombuffer(pack["symbols"].as_py(), np.uint16)
                slots = np.frombuffer(pack["slots"].as_py(), np.int32)
                tokens = np.flatnonzero(flat > known.end)
                classes = flat[tokens].astype(np.int64) - known.end - 1
                seen = np.zeros((pack["n_words"].as_py(), states + 1))
                if pack["slot"].is_valid:
                    found = np.stack([pack[c].values.to_numpy() for c in ("n", *columns)], axis=1)
                    seen[pack["slot"].values.to_numpy()] = found
                n, shares = seen[slots, 0], seen[slots, 1:]
                factors = (shares * scale[classes] + 1) / (n[:, None] + 1)
                begin = np.cumsum(size) - size
                base, word_log, is_known = np.empty(len(flat)), np.zeros(len(flat)), np.full(len(flat), True)
                common = flat <= known.end
                base[common] = base_log[flat[common]]
                base[tokens] = np.log10(n + 1)
                word_log[tokens] = base[tokens] - known.class_log[classes]
                is_known[tokens] = n > 0
                is_known[flat == known.end] = texts > 0
                likely = log10_likelihood(model, np.split(flat, begin[1:]), (tokens, factors))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pack["doc_ids"].values,
                    "held_out": np.full(len(size), pack["part"].as_py() < 0),
                    "n_tokens": size,
                    "n_known": np.add.reduceat(is_known.astype(np.int64), begin),
                    "train_tokens": np.full(len(size), total, np.int64),
                    "base_score": np.add.reduceat(base, begin) - size * smooth,
                    "score": likely + np.add.reduceat(word_log, begin),
                })

    # Each word goes once to every pack that holds it.
    asked = packs.select("pack", F.posexplode("words").alias("slot", "word"))
    found = asked.join(own, "word").groupBy("pack").agg(F.collect_list(F.struct("slot", "n", *columns)).alias("found"))
    found = found.select("pack", *(F.col(f"found.{c}").alias(c) for c in ("slot", "n", *columns)))
    return packs.withColumn("n_words", F.size("words")).drop("words").join(found, "pack", "left").drop("pack").mapInArrow(rate, (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return score(table(spark, tables_dir, "documents"))
