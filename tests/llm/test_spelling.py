"""Spelling variants against a comparison of all pairs, over small texts that the tests make up."""

import random
import re
import zlib
from collections import Counter

import pytest

from paddock.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    longer, other = (a, b) if len(a) > len(b) else (b, a)
    return any(longer[:i] + longer[i + 1:] == other for i in range(len(longer)))


def grouped(counts):
    """word -> (form, root, n, n_near, form_n)"""
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


def found(rows):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows.collect()}


@pytest.fixture(scope="module")
def counts():
    """Made-up words: anagrams, chains of rarer and rarer variants, ties, long runs, other alphabets."""
    r = random.Random(4)
    words = {"".join(r.choice("enthas") for _ in range(r.randint(4, 6))): r.choice((2, 3, 40, 500)) for _ in range(700)}
    words |= {"harbour": 40_000, "harbours": 4_000, "harbourss": 400, "harboursss": 40, "harbor": 4_000, "xharbor": 2}
    words |= {"aaaaaaa": 50, "aaaaaab": 50, "aaaaaac": 5, "x" * 3000: 90, "x" * 2999: 9, "Ödland": 30, "ödland": 3, "привет": 20, "приветы": 2, "a": 7, "b": 70}
    return words


@pytest.mark.parametrize("most", [spelling.BRANCH, 7])
def test_near_words_are_all_pairs_one_edit_apart(spark, counts, most):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    pairs = Counter((r.word, r.near) for r in spelling.near_words(words, most).collect())
    assert pairs == Counter((a, b) for a in counts for b in counts if one_edit(a, b))


def test_forms_and_roots(spark, counts):
    rows = [*counts.items()]
    words = spark.createDataFrame([(w, n, "x", "y") for w, n in rows], "word string, n long, near string, root string")
    result = found(spelling.group_variants(words))
    assert result == grouped(counts)
    assert result["harboursss"][1] == "harbour"


def test_words_of_documents(spark, tmp_path):
    """NULL and empty texts, repeated rows, and variants by a left-out letter."""
    r = random.Random(1)
    vocabulary = ["".join(r.choice("enthasiré") for _ in range(r.randint(5, 12))) for _ in range(60)]
    texts = [None, "", "12 + 3"] + [" ".join(r.choice(vocabulary).title() for _ in range(400)) + "'s x1" for _ in range(30)]
    rows = [*enumerate(texts), (5, texts[5])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            counts[word[:h % len(word)] + word[h % len(word) + 1:] if h % 31 == 0 else word] += 1
    expected = grouped({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})
    assert found(spelling.document_words(spark, str(tmp_path))) == expected
    assert any(form for form, *_ in expected.values())


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
