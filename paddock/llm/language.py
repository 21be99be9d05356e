"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit tells, from the character
n-grams of a text, whether the bit is set. A text's language is the one whose codeword loses least
against the classifiers' margins, so a few wrong bits are outvoted by the others. If the second
best codeword is nearly as close, the text is marked as ambiguous.

The classifiers are fitted on a bounded sample of labelled texts, one bit per task, and every text
is then scored whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch
from paddock.llm.text import table

UNKNOWN = "und"
#: Labelled texts of each language to learn from.
SAMPLE = 300
#: Lengths of the n-grams, and the features that they are hashed to.
LENGTHS, FEATURES = (2, 3, 4), 1 << 15
#: Bits of a codeword once there are too many languages to use every split of them in two.
BITS = 31
#: Steps, step size and decay of the fit.
STEPS, RATE, DECAY = 100, 40.0, 1e-5
#: Below this probability of the best codeword, a text is ambiguous.
CLEAR = 0.6
#: Characters handled at once.
PIECE = 1 << 20


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language, any two of them far apart.

    Few languages get every split into two sides as a bit; more get splits drawn at random, of
    which the draw with the largest least distance is kept.
    """
    if 2 ** (languages - 1) - 1 <= BITS:
        splits = np.arange(1, 2 ** max(languages - 1, 0))
        return np.stack([np.where(splits >> i & 1, 1, -1) for i in range(languages)]) if languages else np.zeros((0, 0), int)
    random, best, apart = np.random.default_rng(0), None, -1
    for _ in range(200):
        words = random.choice((-1, 1), (languages, BITS + 2 * languages.bit_length()))
        least = ((words.shape[1] - words @ words.T) // 2 + np.eye(languages, dtype=int) * words.shape[1]).min()
        if least > apart and (abs(words.sum(axis=0)) < languages).all():
            best, apart = words, least
    return best


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(features, values) of a text's n-grams; its words are runs of letters in lower case, set apart by blanks.

    A value is the square root of the n-gram's share, which keeps a few frequent ones from deciding alone.
    """
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(text), PIECE):
        words = " ".join(re.findall(r"[^\W\d_]+", text[start:start + PIECE].lower()))
        if words:
            codes = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
            for length in LENGTHS:
                hashed = np.full(max(len(codes) - length + 1, 0), length, np.uint64)
                for i in range(length):
                    hashed = (hashed ^ codes[i:len(codes) - length + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
                counts += np.bincount((hashed >> np.uint64(40)).astype(np.int64) % FEATURES, minlength=FEATURES)
    features = np.flatnonzero(counts)
    return features, np.sqrt(counts[features] / max(counts.sum(), 1))


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [ngrams(text) for text in batch["text"]]
        yield pd.DataFrame({"lang": batch["lang"], "features": [f for f, _ in found], "values": [v for _, v in found]})


def _fit(sample: pd.DataFrame) -> pd.DataFrame:
    """Weights of one bit's classifier: logistic regression, both sides of the bit weighing the same."""
    bit, target = int(sample["bit"].iloc[0]), sample["side"].to_numpy(np.float64)
    row = np.repeat(np.arange(len(sample)), sample["features"].map(len))
    column, value = np.concatenate(sample["features"].to_numpy()), np.concatenate(sample["values"].to_numpy())
    balance = np.where(target > 0, 0.5 / max((target > 0).sum(), 1), 0.5 / max((target < 0).sum(), 1))
    weights, ahead = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(STEPS):
        margin = target * (np.bincount(row, value * ahead[column], len(sample)) + ahead[-1])
        pull = balance * target / (1 + np.exp(np.clip(margin, -30, 30)))
        gradient = np.append(np.bincount(column, value * pull[row], FEATURES), pull.sum()) - DECAY * ahead
        moved = ahead + RATE * gradient
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return pd.DataFrame({"bit": [bit], "weights": [weights]})


class Model:
    """Languages, their codewords, and a row of weights per bit."""

    def __init__(self, languages: Sequence[str], weights: np.ndarray):
        self.languages = list(languages)
        self.words = codewords(len(self.languages))
        self.weights = weights

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, probability, ambiguous) of a text."""
        features, values = ngrams(text or "")
        if not len(features) or not self.languages:
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        margins = self.weights[:, features] @ values + self.weights[:, -1]
        loss = np.logaddexp(0, -self.words * margins).sum(axis=1)
        chance = np.exp(loss.min() - loss)
        best = int(loss.argmin())
        score = float(chance[best] / chance.sum())
        return self.languages[best], score, score < CLEAR


def train(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from ``docs`` (doc_id, text, lang), taking ``sample`` rows with letters of each language at most.

    Rows without text, letters or language teach nothing. The number of languages must be small.
    """
    scratch = Scratch(docs.sparkSession, "language")
    usable = docs.where(F.col("lang").isNotNull() & F.rlike("text", F.lit(r"\p{L}")))
    # The order of a hash picks a random sample that reruns repeat.
    order = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample).select("doc_id", "lang")
    texts = usable.select("doc_id", "lang", "text").join(F.broadcast(picked.distinct()), ["doc_id", "lang"])
    known = scratch.save(texts.select("lang", "text").mapInPandas(_features, "lang string, features array<int>, values array<double>"))
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    words = codewords(len(languages))
    if len(languages) < 2:
        return Model(languages, np.zeros((0, FEATURES + 1)))
    sides = docs.sparkSession.createDataFrame([(lang, word.tolist()) for lang, word in zip(languages, words)], "lang string, sides array<int>")
    fitted = known.join(F.broadcast(sides), "lang").select("features", "values", F.posexplode("sides").alias("bit", "side")).groupBy("bit").applyInPandas(
        _fit, "bit int, weights array<double>")
    return Model(languages, np.stack([np.array(r.weights) for r in sorted(fitted.collect(), key=lambda r: r.bit)]))


def identify(docs: DataFrame, model: Model, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """(..., lang_pred, score, ambiguous) for every row of ``docs`` (text, ...), with its columns ``keep``.

    A text that is NULL or has no letter is ``und`` with score 0. Texts of any length are read whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([shared.value.predict(text) for text in batch["text"]], columns=["lang_pred", "score", "ambiguous"])
            yield pd.concat([batch[list(keep)].reset_index(drop=True), found], axis=1)

    kept = docs.select(*keep)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return docs.select(*keep, "text").mapInPandas(predicted, f"{fields}, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, tables_dir: str, folds: int = 3, held: int = 1) -> DataFrame:
    """The predicted language of every document; a checksum of the id holds one fold out of the training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == held
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
