"""BPE encoding and decoding of whole texts, long ones in parallel pieces.

A text beyond ``PIECE`` characters is halved again and again, wherever the middle
falls. The pieces are encoded as rows of their own, on any executor. Neighbouring
results are then joined in a tree: a window around each join is encoded anew and
grows until its tokens agree with both sides, so the ids equal those of the whole.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm.text import table

TOKENIZER = "word_bpe_49k.json"
#: Longest text, in characters, that is encoded in one go.
PIECE = 32_768
#: Words a codec remembers before it drops those that it has not met lately.
REMEMBERED = 150_000
#: A word that is one token wherever it stands, as digits are: it parts words that are encoded together.
MARK = "0"
#: Tokens that a window must share with each side before a join counts as exact.
AGREED = 4
ID = np.dtype("<u4")


class Codec:
    """Ids and decoded text of whole texts, remembering the words it has met.

    The vocabulary drops white space and joins no words over it, so a text's ids are
    those of its words in order.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in special.values()]
        self.names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        (self.mark,) = self.ids(MARK).tolist()
        self.ids_of: dict[str, bytes] = {}
        self.text_of: dict[str, str] = {}
        self.earlier: tuple[dict[str, bytes], dict[str, str]] = {}, {}

    def _learn(self, words: list[str]) -> None:
        """Encode new words together, parted by a mark that none of them holds."""
        plain = [w for w in words if MARK not in w and "<" not in w]
        if any(s in " ".join(plain) for s in self.special):
            plain = [w for w in plain if not any(s in w for s in self.special)]
        for at in range(0, len(plain), 20_000):
            part = plain[at : at + 20_000]
            ids = self.tokenizer.encode_batch_fast([f" {MARK} ".join(part)], add_special_tokens=False)[0].ids
            coded, names = np.array(ids, ID), [self.names[i] for i in ids]
            octets, start = coded.tobytes(), 0
            for word, end in zip(part, [*np.flatnonzero(coded == self.mark).tolist(), len(ids)], strict=True):
                self.ids_of[word] = octets[start * ID.itemsize : end * ID.itemsize]
                self.text_of[word] = " ".join(names[start:end])
                start = end + 1
        for word in set(words).difference(plain):
            ids = self.ids(word)
            self.ids_of[word], self.text_of[word] = ids.tobytes(), self.decode(ids)

    def encode_all(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids, as little-endian 32-bit numbers, and what they decode to."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.ids_of) > REMEMBERED // 2:
            self.earlier = self.ids_of, self.text_of
            self.ids_of, self.text_of = {}, {}
        new, (ids_of, text_of) = set().union(*split).difference(self.ids_of), self.earlier
        for word in new.intersection(ids_of):
            self.ids_of[word], self.text_of[word] = ids_of[word], text_of[word]
        self._learn(list(new.difference(ids_of)))
        for words in split:
            yield b"".join(map(self.ids_of.__getitem__, words)), " ".join(filter(None, map(self.text_of.__getitem__, words)))

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID)

    def decode(self, ids: np.ndarray) -> str:
        """What the ids stand for, special tokens included."""
        return " ".join([self.names[i] for i in ids.tolist()])


@lru_cache(1)
def codec_for(path: str) -> Codec:
    """The codec of a worker process, kept from task to task."""
    return Codec(path)


def common_start(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def common_end(a: np.ndarray, b: np.ndarray) -> int:
    return common_start(a[::-1], b[::-1])


def join(codec: Codec, left: tuple[str, np.ndarray], right: tuple[str, np.ndarray]) -> tuple[str, np.ndarray]:
    """Text and ids of two neighbouring parts as one."""
    (a, a_ids), (b, b_ids) = left, right
    width = 32
    while width < max(len(a), len(b)):
        before, after = a[-width:], b[:width]
        middle, tail, head = codec.ids(before + after), codec.ids(before), codec.ids(after)
        # Tokens tail[low:keep] stand in the left part, in the window's left half and in the window.
        low = len(tail) - common_end(a_ids, tail) if width < len(a) else 0
        keep = common_start(middle, tail)
        # Likewise head[resume:high] for the right part.
        high = common_start(b_ids, head) if width < len(b) else len(head)
        resume = len(head) - common_end(middle, head)
        whole = (width < len(a) or len(before) == len(a)) and keep <= len(middle) - (len(head) - resume)
        if whole and keep - low >= AGREED and high - resume >= AGREED:
            inner = middle[keep : len(middle) - (len(head) - resume)]
            return a + b, np.concatenate((a_ids[: len(a_ids) - (len(tail) - keep)], inner, b_ids[resume:]))
        width = width * 5 // 3 + 1
    return a + b, codec.ids(a + b)


def join_all(codec: Codec, parts: list[tuple[str, np.ndarray]]) -> np.ndarray:
    """Ids of the whole text from its pieces' ids, joined pairwise in a tree."""
    while len(parts) > 1:
        pairs = [join(codec, a, b) for a, b in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[len(pairs) * 2 :]
    return parts[0][1]


def halves(text: str, most: int) -> list[str]:
    """The text cut in halves until no piece is longer than ``most``.

    Cuts avoid characters that Unicode normalization may join to the one before.
    """
    if len(text) <= most:
        return [text]
    cut = len(text) // 2
    while cut < len(text) and (unicodedata.category(text[cut])[0] == "M" or "ᄀ" <= text[cut] <= "ᇿ"):
        cut += 1
    if cut == len(text):
        return [text]
    return halves(text[:cut], most) + halves(text[cut:], most)


RESULT = "doc_id long, n_tokens long, ids binary, decoded string"


def _coded(doc_id: list, coded: list[tuple[bytes, str]]) -> pd.DataFrame:
    return pd.DataFrame({
        "doc_id": pd.array(doc_id, "Int64"),
        "n_tokens": [len(ids) // ID.itemsize for ids, _ in coded],
        "ids": [ids for ids, _ in coded],
        "decoded": [text for _, text in coded],
    })


def encode_texts(docs: DataFrame, tokenizer: str, piece: int = PIECE) -> DataFrame:
    """Token count, ids and decoded text for every row of ``docs`` (doc_id, text).

    ``ids`` holds little-endian unsigned 32-bit integers, ready to be put one after another.
    ``tokenizer`` is a file that every executor can read. NULL texts count as empty.
    Special tokens inside texts are encoded as such.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_for(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at : at + 1000]
                yield _coded(rows["doc_id"].tolist(), list(codec.encode_all(rows["text"].tolist())))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                parts = halves(text, piece)
                yield pd.DataFrame({"row": row, "doc_id": doc_id, "part": range(len(parts)), "text": parts}).astype(
                    {"doc_id": "Int64"})

    def encode_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_for(tokenizer)
        for batch in batches:
            yield batch.assign(ids=[ids for ids, _ in codec.encode_all(batch["text"].tolist())]).astype(
                {"doc_id": "Int64"})

    def assemble(parts: pd.DataFrame) -> pd.DataFrame:
        codec = codec_for(tokenizer)
        parts = parts.sort_values("part")
        ids = join_all(codec, [(t, np.frombuffer(i, ID)) for t, i in zip(parts["text"], parts["ids"])])
        doc_id = parts["doc_id"].iat[0]
        return _coded([None if pd.isna(doc_id) else int(doc_id)], [(ids.tobytes(), codec.decode(ids))])

    short = texts.where(F.char_length("text") <= piece).mapInPandas(whole, RESULT)
    long = texts.where(F.char_length("text") > piece).withColumn("row", F.monotonically_increasing_id())
    parts = long.mapInPandas(cut, "row long, doc_id long, part int, text string").repartition("row", "part")
    coded = parts.mapInPandas(encode_parts, "row long, doc_id long, part int, text string, ids binary")
    return short.unionByName(coded.groupBy("row").applyInPandas(assemble, RESULT))


def with_digests(coded: DataFrame) -> DataFrame:
    """SHA-256 digests in place of the ids and the decoded text of ``encode_texts``."""
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def encode(docs: DataFrame, tokenizer: str, piece: int = PIECE) -> DataFrame:
    """Token count and digests of ids and decoded text for every row of ``docs`` (doc_id, text)."""
    return with_digests(encode_texts(docs, tokenizer, piece))


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``encode_texts`` with the vocabulary file of a folder, by default the one in TOKENIZER_DIR."""
    return encode_texts(docs, os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document."""
    return with_digests(encode_documents(table(spark, tables_dir, "documents")))
