"""Column shaping: renames, lineage stamps, ordered de-duplication.

Each function maps a DataFrame to a DataFrame with one ``select`` so the
projections collapse into the scan's code-generated stage.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def snake_case(name: str) -> str:
    """``positionText`` -> ``position_text``, ``raceId`` -> ``race_id``."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping; names absent from ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def to_snake_case(df: DataFrame, overrides: Mapping[str, str] | None = None,
                  drop: Iterable[str] = ()) -> DataFrame:
    """One projection that drops ``drop`` and renames the rest to snake_case."""
    overrides = dict(overrides or {})
    dropped = set(drop)
    return df.select(
        *[F.col(c).alias(overrides.get(c, snake_case(c))) for c in df.columns if c not in dropped]
    )


def add_lineage(df: DataFrame, data_source: str, file_date: str,
                loaded_at: Column | None = None) -> DataFrame:
    """Stamp each row with its source label, delivery date and load instant.

    ``loaded_at`` defaults to ``current_timestamp()``, one value for the whole
    query; pass a literal to make a load reproducible.
    """
    return df.withColumns({
        "data_source": F.lit(data_source),
        "file_date": F.lit(file_date),
        "ingestion_date": loaded_at if loaded_at is not None else F.current_timestamp(),
    })


def partition_column_last(df: DataFrame, column: str) -> DataFrame:
    """Move ``column`` last, the order positional partitioned inserts expect."""
    return df.select(*[c for c in df.columns if c != column], column)


def dedupe_by_key(df: DataFrame, keys: Iterable[str], order: Iterable[Column]) -> DataFrame:
    """Keep one row per key (NULLs equal): the first by ``order``.

    The order makes the survivor deterministic; a window over the key needs a
    single shuffle on it and no sort of the whole table.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
