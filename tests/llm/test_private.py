"""Personal data in documents against plain regular expressions. All texts are made up for the tests."""

import hashlib
import random
import re
import time

from paddock.llm import private

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        twice = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def spans(text):
    return [(kind, m.start(), m.end()) for kind, form in FORMS.items() for m in re.finditer(form, text or "") if valid(kind, m[0])]


def write(spark, folder, texts):
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")


def test_fixed_forms_of_a_table(spark, tmp_path):
    r = random.Random(6)
    parts = ("a.b@c-d.org", "x@y", "@", "1.2.3.4", "1.2.3.4.5", "256.1.1.1", "001.02.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111",
             "+1 (716) 555-8176", "+12", "+49 30 1234567", "é😀", "user = 7", "card:", "\n", " ", ".", "-", "12 ", "5", "0000 0000 0000 0000 ")
    texts = [None, "", *("".join(r.choice(parts) + r.choice(("", " ", "  ")) for _ in range(r.randint(1, 40))) for _ in range(400))]
    write(spark, tmp_path, texts)
    for row in private.document_private(spark, str(tmp_path)).collect():
        expected = spans(texts[row.doc_id])
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == kind for s in expected) for kind in FORMS]
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), texts[row.doc_id]


def test_long_text_full_of_identifiers(spark, tmp_path):
    """Contexts around known addresses reveal account names, each at its own place, also late in a long text."""
    r = random.Random(2)
    known = [f"write to mail u{i}@site{i % 50}.org today please" for i in range(300)]
    hidden = ["write to mail %08x%03d today please" % (r.getrandbits(32), r.randint(0, 999)) for _ in range(60)]
    long = ("  \n" + "and so the ship sailed on " * 5).join(r.sample(known + hidden, 360) * 16)
    write(spark, tmp_path, [long, *known])
    began = time.time()
    row = private.document_private(spark, str(tmp_path)).where("doc_id = 0").first()
    assert len(long) > 900_000 and time.time() - began < 120
    found = [s.split(":") for s in row.spans.split(",")]
    secrets = [long[int(a):int(b)] for kind, a, b in found if kind == "secret"]
    assert sorted(secrets) == sorted(w for line in hidden * 16 for w in line.split() if w[:1].isalnum() and any(c.isdigit() for c in w))
