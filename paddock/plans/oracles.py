"""Reference SQL for the reports, run by DuckDB over the same feed tables.

Each ``sql/<query>.sql`` file states what one query returns, directly over
the delivered feed tables (registered as views under their feed names).
``_shared_tables.sql`` defines the processed tables and race_results after
all three deliveries once; every query is prefixed with those definitions.
Tests compare each Spark query with its SQL. Files under
``sql/without_load_time`` state queries whose rows also carry load instants,
minus those columns.
"""

from __future__ import annotations

from importlib import resources

SHARED = "_shared_tables.sql"


def _read(name: str) -> str:
    return resources.files("paddock.plans").joinpath("sql", name).read_text()


def shared_tables() -> str:
    """The shared definitions, ready to follow ``WITH``."""
    return "\n".join(line for line in _read(SHARED).splitlines() if not line.startswith("--"))


def queries_in(folder) -> dict[str, str]:
    """Query name to complete DuckDB SQL for every ``.sql`` file in ``folder``."""
    shared = shared_tables()
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if not entry.is_file() or not entry.name.endswith(".sql") or entry.name == SHARED:
            continue
        body = entry.read_text().strip().rstrip(";")
        if body.upper().startswith("WITH "):
            out[entry.name[:-4]] = f"WITH {shared},\n{body[5:]}"
        else:
            out[entry.name[:-4]] = f"WITH {shared}\n{body}"
    return out


def oracle_queries(folder: str = "sql") -> dict[str, str]:
    """Query name to complete DuckDB SQL, for the library's reports."""
    return queries_in(resources.files("paddock.plans").joinpath(folder))


LOAD_TIME_COLUMNS = ("ingestion_date", "created_date", "updated_date")


def load_time_free_queries() -> dict[str, str]:
    """SQL for queries whose rows carry load instants, without those columns.

    The instants depend on when a job ran, so these are compared with the
    query's output after dropping ``LOAD_TIME_COLUMNS``.
    """
    return oracle_queries("sql/without_load_time")
