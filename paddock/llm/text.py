"""Column expressions over texts that the operators share.

White space means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return; a word is a run of other characters.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
WHITE_CLASS = r"[\x20\x09-\x0D]"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def stripped(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE))


def words(text: Column) -> Column:
    """The words of a text in order; no words for NULL and blank texts."""
    bare = stripped(F.coalesce(text, F.lit("")))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"{WHITE_CLASS}+", -1))


def lines(text: Column) -> Column:
    """The text cut at every line feed; one empty line for NULL."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case, every other character as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    spelled = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(only_ascii, F.lower(text)).otherwise(spelled)
