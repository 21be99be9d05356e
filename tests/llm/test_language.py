"""Language identification by its accuracy on held-out texts, which the tests make up."""

import random
import zlib

import numpy as np
import pytest

from paddock.llm import language

#: Syllables of made-up languages.
SYLLABLES = {"aa": "ka lo mi tun", "bb": "sch ei ung ber", "cc": "eau oi ré mi", "dd": "ción ar lo ñe", "ee": "ov sky da ra", "ff": "при ве дом ло",
             "gg": "zz ka wu ei", "hh": "th er ing oi"}


def text(lang, r, n):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(r.choice(parts) for _ in range(r.randint(1, 4))) for _ in range(n)).capitalize()


@pytest.mark.parametrize("languages", [2, 4, 8])
def test_held_out_texts_get_their_language(spark, tmp_path, languages):
    """Short and long texts, NULL texts and labels, texts without letters, repeated rows."""
    r = random.Random(languages)
    known = sorted(SYLLABLES)[:languages]
    rows = [(i, text(known[i % languages], r, r.choice((8, 40, 300))), known[i % languages], "x") for i in range(60 * languages)]
    odd = [(9001, None, "aa", "x"), (9002, "", None, "x"), (9003, "12 + 3 = 15", "bb", "x"), (9004, text("aa", r, 60_000), None, "x")]
    spark.createDataFrame(rows + odd + rows[:2], "doc_id long, text string, lang string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    found = language.document_languages(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) + len(odd) + 2
    by_id = {f.doc_id: f for f in found}
    assert all(f.held_out == (zlib.crc32(str(f.doc_id).encode()) % 3 == 1) and 0 <= f.score <= 1 for f in found)
    assert [by_id[i].lang_pred for i in (9001, 9002, 9003, 9004)] == ["und", "und", "und", "aa"]
    held = [(by_id[i].lang_pred, lang) for i, _, lang, _ in rows if by_id[i].held_out]
    assert np.mean([a == b for a, b in held]) >= 0.97


def test_codewords_correct_errors():
    for languages in (4, 5, 12, 40):
        words = language.codewords(languages)
        apart = [(a != b).sum() for i, a in enumerate(words) for b in words[:i]]
        assert min(apart) >= 3


def test_without_labels_or_with_one_language(spark):
    schema = "doc_id long, text string, lang string"
    none = language.train(spark.createDataFrame([(1, "some words", None)], schema))
    assert none.predict("some words") == ("und", 0.0, True)
    one = language.train(spark.createDataFrame([(1, "some words", "en")], schema))
    assert one.predict("other words")[:2] == ("en", 1.0) and one.predict("1")[0] == "und"
    assert language.identify(spark.createDataFrame([], schema), one).count() == 0
