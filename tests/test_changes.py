"""Row-level change operators against small hand-built tables."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.operators import changes as M

SCHEMA = "k1 bigint, k2 bigint, val string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_inserts_and_keeps(spark):
    tgt = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (None, 1, "n")], SCHEMA)
    src = spark.createDataFrame([(1, 1, "A"), (3, 1, "c"), (None, 1, "n2"), (4, None, None)], SCHEMA)
    out = M.upsert(tgt, src, ["k1", "k2"]).collect()
    # NULL keys never match, so both NULL-key rows stay and the new ones arrive.
    want = [(1, 1, "A"), (2, 1, "b"), (None, 1, "n"), (3, 1, "c"), (None, 1, "n2"), (4, None, None)]
    assert sorted(map(tuple, out), key=repr) == sorted(want, key=repr)


def test_upsert_source_null_overwrites(spark):
    tgt = spark.createDataFrame([(1, 1, "a")], SCHEMA)
    src = spark.createDataFrame([(1, 1, None)], SCHEMA)
    assert rows(M.upsert(tgt, src, ["k1", "k2"])) == [(1, 1, None)]


def test_upsert_replaces_every_matching_stored_row(spark):
    tgt = spark.createDataFrame([(1, 1, "a"), (1, 1, "a")], SCHEMA)
    src = spark.createDataFrame([(1, 1, "z")], SCHEMA)
    assert rows(M.upsert(tgt, src, ["k1", "k2"])) == [(1, 1, "z"), (1, 1, "z")]


def test_upsert_inserts_unmatched_duplicates(spark):
    tgt = spark.createDataFrame([(1, 1, "a")], SCHEMA)
    src = spark.createDataFrame([(2, 1, "b"), (2, 1, "b")], SCHEMA)
    assert rows(M.upsert(tgt, src, ["k1", "k2"])) == [(1, 1, "a"), (2, 1, "b"), (2, 1, "b")]


def test_upsert_fails_on_ambiguous_match(spark):
    tgt = spark.createDataFrame([(1, 1, "a")], SCHEMA)
    src = spark.createDataFrame([(1, 1, "x"), (1, 1, "y")], SCHEMA)
    with pytest.raises(Exception, match="several source rows"):
        M.upsert(tgt, src, ["k1", "k2"]).collect()


def test_update_where_null_predicate_keeps_row(spark):
    df = spark.createDataFrame([(1, 5), (2, 12), (3, None)], "id bigint, position int")
    out = M.update_where(df, F.col("position") <= 10, {"position": F.lit(0)})
    assert rows(out) == [(1, 0), (2, 12), (3, None)]


def test_delete_where_null_predicate_keeps_row(spark):
    df = spark.createDataFrame([(1, 5), (2, 12), (3, None)], "id bigint, position int")
    assert rows(M.delete_where(df, F.col("position") > 10)) == [(1, 5), (3, None)]


def test_upsert_columns_keeps_unlisted_and_nulls_on_insert(spark):
    tgt = spark.createDataFrame([(1, "a", "keep", "d1")], "id bigint, v string, other string, created string")
    src = spark.createDataFrame([(1, "A"), (2, "B")], "id bigint, v string")
    out = M.upsert_columns(
        tgt, src, ["id"], update_set={"v": F.col("src.v")},
        insert_values={"id": F.col("src.id"), "v": F.col("src.v"), "created": F.lit("d2")})
    assert rows(out) == [(1, "A", "keep", "d1"), (2, "B", None, "d2")]


batches = st.lists(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 1), st.sampled_from("xyz")),
             max_size=5),
    min_size=1, max_size=3)


@settings(max_examples=15, deadline=None)
@given(batches)
def test_replay_equals_sequential_upserts(spark, loads):
    # Made-up keyed batches, repeated keys and NULL keys included.
    state = None
    failed = False
    tagged = []
    for v, batch in enumerate(loads, start=1):
        df = spark.createDataFrame(batch, SCHEMA)
        tagged += [(*r, v) for r in batch]
        try:
            state = M.upsert(state, df, ["k1", "k2"])
            state = spark.createDataFrame(state.collect(), SCHEMA)
        except Exception:
            failed = True
            break
    hist = spark.createDataFrame(tagged, SCHEMA + ", version bigint")
    replay = M.replay_upserts(hist, ["k1", "k2"]).drop("version")
    if failed:
        with pytest.raises(Exception):
            replay.collect()
    else:
        assert sorted(map(repr, replay.collect())) == sorted(map(repr, state.collect()))
