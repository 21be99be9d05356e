"""Catalog and SQL access: by-name inserts, bound parameters, views."""

import pytest

from paddock.sources import catalog as C
from paddock.workspace import new_run_dir


def test_insert_by_name_aligns_and_rejects(spark):
    root = new_run_dir(spark, "test-insert")
    spark.sql(f"CREATE TABLE ins_test (id BIGINT, name STRING, born DATE) USING parquet LOCATION '{root}/t'")
    df = spark.createDataFrame([("Ann", 1)], "name string, id bigint").selectExpr("name", "id", "DATE'2000-01-02' AS born")
    C.insert_by_name(df, "ins_test")
    assert [tuple(r) for r in spark.table("ins_test").collect()][0][:2] == (1, "Ann")
    with pytest.raises(ValueError):
        C.insert_by_name(df.withColumnRenamed("born", "bron"), "ins_test")
    with pytest.raises(ValueError):
        C.insert_by_name(df.drop("born"), "ins_test")
    assert spark.table("ins_test").count() == 1


def test_bound_parameter_never_widens_the_filter(spark):
    rr = spark.createDataFrame([(1, 2019, "a", "t", 1.0, 1), (2, 2020, "b", "t", 2.0, 2)],
                               "race_id bigint, race_year int, driver_name string, team string, points float, position int")
    assert C.season_rows_sql(spark, rr, 2020).count() == 1
    try:
        n = C.season_rows_sql(spark, rr, "2020 OR 1=1").count()
    except Exception:
        n = 0
    assert n == 0


def test_views_of_three_kinds(spark):
    root = new_run_dir(spark, "test-views")
    df = spark.range(5).withColumnRenamed("id", "k")
    df.write.parquet(f"{root}/base")
    spark.sql(f"CREATE TABLE views_base USING parquet LOCATION '{root}/base'")
    names = C.create_views(spark.table("views_base").where("k < 3"), "v_test", "views_base", "k < 3")
    assert spark.table(names["session"]).count() == 3
    assert spark.newSession().table(names["global"]).count() == 3
    assert spark.table(names["permanent"]).count() == 3
