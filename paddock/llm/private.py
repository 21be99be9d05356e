"""Personal data and credentials in texts, found by fixed forms and by learned contexts.

Fixed forms find e-mail addresses, IP addresses, card and phone numbers. They and known
credential forms seed a bootstrapped extraction: values are linked to lexical patterns,
namely the name they are assigned to, as in ``user = "..."``, and the two words before and
after them in running text. Patterns are scored by the instances they share with the
seeds, and instances by their patterns, in turns. Confident patterns then reveal
identifiers that no fixed form describes, unless they look like ordinary words: which
shapes of values do is learned from the texts, too. All steps are DataFrame operations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch
from paddock.llm.text import bind, table, words


class Form(NamedTuple):
    """A kind of match, its pattern, and a string without which a text has none."""

    kind: str
    pattern: str
    needs: str


KINDS = ("email", "ip", "card", "phone")
#: What can be a value, in running text or assigned to a name.
CORE = r"[A-Za-z0-9_+/](?:[A-Za-z0-9_@.+/-]*[A-Za-z0-9_+/])?={0,2}"
#: Patterns start only where a match can start, so that long runs are scanned once.
FORMS = (
    Form("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "[@]"),
    Form("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    # Whole runs of 16 to 19 digits, each after one blank or hyphen at most.
    Form("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", "[0-9][ -]?[0-9][ -]?[0-9]"),
    Form("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
    Form("key", r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])", "AKIA"),
    Form("slot", rf"(?<![A-Za-z0-9_.-])[A-Za-z_][A-Za-z0-9_.-]{{0,63}}+[\"']?[ \t]*+(?:=>|:=|[=:])[ \t]*+[\"']?{CORE}",
         "[=:]>?[ \t]*+[\"']?[A-Za-z0-9_+/]"),
)
#: The value of a slot, after its name.
VALUE = r"^[A-Za-z0-9_.-]+[\"']?[ \t]*(?:=>|:=|[=:])[ \t]*[\"']?(.*)$"
#: Values of this form are taken for credentials when they are assigned to a name.
SEED = "^[0-9a-f]{40}$"
ROUNDS, DECAY, CONFIDENT = 5, 0.8, 0.6
#: Words around a value are a pattern if they stand around two distinct seeds at least, and seeds
#: make up this share of what they stand around; with less, no round can make them confident.
SHARED, SHARE = 2, 0.2
#: One text in so many is searched for such words, in turn; the last turn takes all texts.
PARTS = (64, 8, 1)
#: Characters beside a match in which the words around it are looked for.
NEAR = 100


def _matches(text: Column, form: Form) -> Column:
    """(kind, place, gap before the match, match, text before and after it) of every match in order."""

    def rows(found: Column) -> Column:
        return bind(F.split(text, form.pattern, -1), lambda gaps: F.transform(found, lambda match, i: F.struct(
            F.lit(form.kind).alias("kind"), i.alias("place"), F.char_length(F.get(gaps, i)).alias("gap"), match.alias("match"),
            around(F.right(F.get(gaps, i), F.lit(NEAR))).alias("before"), around(F.left(F.get(gaps, i + 1), F.lit(NEAR))).alias("after"))))

    def around(gap: Column) -> Column:
        return F.lit(None).cast("string") if form.kind == "slot" else gap

    none = F.array().cast("array<struct<kind:string,place:int,gap:int,match:string,before:string,after:string>>")
    return F.when(F.rlike(text, F.lit(form.needs)), bind(F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0)), rows)).otherwise(none)


def _valid(kind: Column, match: Column) -> Column:
    """Whether a match passes the check of its kind."""
    octet = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    digits = F.regexp_replace(match, "[^0-9]", "")

    def luhn(number: Column) -> Column:
        def part(digit: Column, i: Column) -> Column:
            value = digit.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
            return value - F.when(value > 9, 9).otherwise(0)

        return F.aggregate(F.transform(F.split(F.reverse(number), ""), part), F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0

    return (
        F.when(kind == "ip", F.rlike(match, F.lit(rf"^{octet}(?:\.{octet}){{3}}$")))
        .when(kind == "card", luhn(digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _side(side: str, first: Column, second: Column) -> Column:
    """A pattern's key: two neighbouring words on one side of a value."""
    return F.when(first.isNotNull() & second.isNotNull(), F.xxhash64(F.lit(side), F.lower(first), F.lower(second)))


def _beside() -> tuple[Column, Column]:
    """Words before and after a match; quotes, brackets and marks that touch it are part of no word."""
    return words(F.regexp_replace("before", r"\S++$", "")), words(F.regexp_replace("after", r"^\S++", ""))


def _seeded_words(seeds: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """(key): pairs of words that mostly stand beside identifiers; ``seeds`` has (match, before, after)."""
    left, right = _beside()
    last = F.size(left) - 1
    keys = F.array(_side("before", F.get(left, last - 1), F.get(left, last)), _side("after", F.get(right, F.lit(0)), F.get(right, F.lit(1))))
    shared = scratch.save(
        seeds.select("match", F.explode(keys).alias("key")).where("key IS NOT NULL")
        .groupBy("key", "match").agg(F.count("*").alias("n"))
        .groupBy("key").agg(F.sum("n").alias("seeds"), F.count("*").alias("values")).where(F.col("values") >= SHARED))
    # Common pairs of words are left out once a part of the texts holds too many of them.
    for part in PARTS:
        said = texts.where(F.pmod(F.xxhash64("row"), F.lit(part)) == 0).select(words(F.col("text")).alias("w")).select("w", F.posexplode("w").alias("i", "word"))
        total = said.select(F.explode(F.array(*_keys())).alias("key")).join(shared.select("key"), "key").groupBy("key").agg(F.count("*").alias("total"))
        shared = scratch.save(shared.join(total, "key", "left").where(F.col("seeds") >= SHARE * F.coalesce("total", F.lit(0))).select("key", "seeds"))
    return shared.select("key")


def _keys() -> tuple[Column, Column]:
    """Keys of the words before and after word ``i`` of ``w``."""
    def at(step: int) -> Column:
        return F.get("w", F.col("i") + step)

    return _side("before", at(-2), at(-1)), _side("after", at(1), at(2))


def _spoken(texts: DataFrame, keys: DataFrame, scratch: Scratch) -> DataFrame:
    """(row, end, value, pattern) of every value beside the words of ``keys``."""
    said = texts.select("row", words(F.col("text")).alias("w")).select("row", "w", F.posexplode("w").alias("i", "word"))
    beside = scratch.save(said.select("row", "i", F.explode(F.array(*_keys())).alias("key")).join(keys, "key"))
    # Each word with the white space in front of it, so that their lengths add up to its end.
    pieces = F.posexplode(F.regexp_extract_all("text", F.lit(r"\s*+\S++"), F.lit(0))).alias("i", "piece")
    so_far = W.partitionBy("row").orderBy("i").rowsBetween(W.unboundedPreceding, 0)
    placed = texts.join(beside.select("row").distinct(), "row", "left_semi").select("row", pieces).withColumn("to", F.sum(F.char_length("piece")).over(so_far))
    value = F.regexp_extract("piece", rf"^[^A-Za-z0-9_+/]*+({CORE})[^A-Za-z0-9_+/=]*+$", 1)
    lead = F.char_length(F.regexp_extract("piece", r"^[^A-Za-z0-9_+/]*+", 0))
    return placed.join(beside, ["row", "i"]).withColumn("value", value).where("value <> ''").select(
        "row", (F.col("to") - F.char_length("piece") + lead + F.char_length("value")).alias("end"), "value",
        F.concat(F.lit("words "), F.col("key").cast("string")).alias("pattern"))


def _shape(value: str) -> Column:
    """The kinds of characters in a value, and its length in powers of two."""
    kinds = (F.when(F.rlike(value, F.lit(kind)), kind) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return F.concat_ws(" ", *kinds, F.floor(F.log2(F.char_length(value))).cast("string"))


def _identifier_shapes(values: DataFrame, seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """(shape): shapes of values that share patterns with seeds, where most are no ordinary words.

    Ordinary are names, words beside seeds, and values that also stand elsewhere in the texts.
    """
    seeded = values.where("seed").select("pattern").distinct()
    shared = values.where("NOT seed").join(seeded, "pattern", "left_semi").select("row", "start", "value").distinct()
    said = texts.select(F.explode(words(F.col("text"))).alias("value")).groupBy("value").agg(F.count("*").alias("said"))
    hidden = shared.groupBy("value").agg(F.count("*").alias("n")).join(said, "value", "left").select(
        "value", (F.coalesce("said", F.lit(0)) > F.col("n")).alias("ordinary"))
    names = values.where(F.startswith("pattern", F.lit("name "))).select(F.substring("pattern", 6, 100).alias("value"))
    beside = seeds.select(F.explode(F.concat(*_beside())).alias("value"))
    ordinary = names.union(beside).distinct().withColumn("ordinary", F.lit(True))
    return hidden.union(ordinary).groupBy(_shape("value").alias("shape")).agg(
        F.sum(F.when(F.col("ordinary"), -1).otherwise(1)).alias("surplus")).where("surplus > 0").select("shape")


def confident_instances(found: DataFrame, shapes: DataFrame, scratch: Scratch) -> DataFrame:
    """(pattern, value): the seeds, and values that patterns shared with seeds reveal.

    ``found`` has (pattern, value, seed). A seed scores 1, a pattern the mean of its distinct
    values, and any other value of one of the ``shapes`` ``DECAY`` times its best pattern. Seeds are known
    by their form, so they are returned however little their pattern is trusted.
    """
    known = found.groupBy("pattern", "value").agg(F.max("seed").alias("seed")).withColumn("shape", _shape("value"))
    links = scratch.save(known.join(F.broadcast(shapes.withColumn("fits", F.lit(True))), "shape", "left").select(
        "pattern", "value", "seed", F.coalesce("fits", F.lit(False)).alias("open")))
    values = links.groupBy("value").agg(F.max("seed").cast("double").alias("score"))
    for _ in range(ROUNDS):
        patterns = scratch.save(links.join(values, "value").groupBy("pattern").agg(F.avg("score").alias("trust")))
        best = F.when(F.max("seed"), 1.0).when(F.max("open"), DECAY * F.max("trust")).otherwise(0.0)
        values = scratch.save(links.join(patterns, "pattern").groupBy("value").agg(best.alias("score")))
    reported = F.col("seed") | F.col("open") & (F.col("trust") >= CONFIDENT)
    return links.join(patterns, "pattern").where(reported).select("pattern", "value")


def find_private(docs: DataFrame) -> DataFrame:
    """(doc_id, base, found) for every row of ``docs`` (doc_id, text).

    Both are sorted arrays of (rank of the kind, kind, start, end) in code points, end
    exclusive: ``base`` the fixed forms, ``found`` those and what contexts reveal.
    Matches of one kind don't overlap; one that fails its check is dropped. NULL texts
    count as empty, and repeated rows are searched each on its own. Texts of any length are
    searched whole, in time that grows with their length.
    """
    scratch = Scratch(docs.sparkSession, "private")
    # Stored, so that every later step sees the same row numbers.
    texts = scratch.save(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row")))
    every = F.concat(*(_matches(F.col("text"), form) for form in FORMS))
    rows = scratch.save(texts.select("row", F.explode(every).alias("m")).select("row", "m.*"))
    so_far = W.partitionBy("row", "kind").orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    placed = scratch.save(
        rows.withColumn("end", F.sum(F.col("gap") + F.char_length("match")).over(so_far))
        .where(_valid(F.col("kind"), F.col("match")))
        .withColumn("start", F.col("end") - F.char_length("match"))
    )
    fixed = placed.where("kind <> 'slot'")
    name = F.lower(F.regexp_extract("match", r"^[A-Za-z0-9_.-]+", 0))
    slots = placed.where("kind = 'slot'").select(
        "row", "end", F.regexp_extract("match", VALUE, 1).alias("value"), F.concat(F.lit("name "), name).alias("pattern"))
    spoken = _spoken(texts, _seeded_words(fixed, texts, scratch), scratch)
    # A value where a fixed form starts or ends is part of that form's match, which is a seed and reported once.
    starts, ends = (fixed.groupBy("row", at).agg(F.max("match").alias(f"from_{at}")) for at in ("start", "end"))
    match = F.coalesce("from_start", "from_end")
    values = scratch.save(
        slots.unionByName(spoken).withColumn("start", F.col("end") - F.char_length("value"))
        .join(starts, ["row", "start"], "left").join(ends, ["row", "end"], "left")
        .select("row", "start", "end", "pattern", F.coalesce(match, "value").alias("value"), match.isNotNull().alias("fixed"),
                (match.isNotNull() | F.rlike("value", F.lit(SEED))).alias("seed")))
    shapes = scratch.save(_identifier_shapes(values, fixed, texts))
    revealed = values.where("NOT fixed").join(confident_instances(values, shapes, scratch), ["pattern", "value"]).select(
        "row", F.lit("secret").alias("kind"), "start", "end").distinct()
    rank = F.array_position(F.array(*map(F.lit, (*KINDS, "key", "secret"))), F.col("kind")).cast("int")
    spans = fixed.select("row", "kind", "start", "end").unionByName(revealed).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct(rank.alias("rank"), "start", "end", "kind"))).alias("found"))
    found = F.coalesce("found", F.array().cast("array<struct<rank:int,start:bigint,end:bigint,kind:string>>"))
    return texts.select("row", "doc_id").join(spans, "row", "left").select("doc_id", found.alias("found")).withColumn(
        "base", F.filter("found", lambda s: s["rank"] <= len(KINDS)))


def document_private(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data for every document."""

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_private(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *map(number, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("found").alias("spans"))
