"""The whole corpus pipeline over small documents that the test makes up."""

import os
import random
from pathlib import Path

import corpus_pipeline
import numpy as np
from paddock.llm import bpe, line_dedup, mixing
from paddock.workspace import shared_root

SHARED = "This footer line is long enough to count and closes many of the pages."


def prose(seed):
    r = random.Random(seed)
    words = "the of and to a in that is was for".split() + [f"word{i}" for i in range(200)]
    return ". ".join(" ".join(r.choices(words, k=12)).capitalize() for _ in range(20)) + "."


def test_stages_drop_junk_lines_and_copies_and_leave_one_table(spark, tmp_path):
    texts = [f"{prose(i)}\n{SHARED}" for i in range(30)] + [f"{prose(3)}\n{SHARED}", None, "", "too short"]
    rows = [(i, t, None, "ab"[i % 2], None, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    root = Path(shared_root(spark).removeprefix("file:"))
    before = set(root.iterdir()) if root.exists() else set()
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in mix}
    assert kept and kept <= set(range(30))
    tokenizer = bpe.Codec(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER)).tokenizer
    for r in mix:
        ids = tokenizer.encode(texts[r.doc_id].removesuffix(f"\n{SHARED}"), add_special_tokens=False).ids
        footer = tokenizer.encode(SHARED, add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() in (ids, ids + footer) and r.n_tokens * 4 == len(r.ids)
        assert r.decoded == tokenizer.decode(np.frombuffer(r.ids, "<u4").tolist(), skip_special_tokens=False)
    assert len(set(root.iterdir()) - before) == 1


def test_stages_keep_columns_named_like_their_own(spark):
    names = "dropped version _version copies size _size _id _copy row others keeper col".split()
    schema = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    rows = [(i, f"{SHARED}\nline {i}" if i else None, "s", None, *names) for i in range(8)]
    docs = spark.createDataFrame(rows, schema)
    lines = line_dedup.drop_shared_lines(docs)
    assert lines.columns == docs.columns
    got = {r.doc_id: r for r in lines.collect()}
    assert [got[i].text for i in (0, 1, 7)] == [None, "line 1", f"{SHARED}\nline 7"]
    assert all(list(r)[4:] == names for r in got.values())
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and all(list(r)[4:] == names for r in mixed.collect())
