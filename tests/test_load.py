"""Loading raw tables: declared schemas, collapsed copies, quarantined keys, clean keys."""

from __future__ import annotations

import os

import pytest

from oracle import duck
from shoplens.sources import load
from shoplens.sources.load import LOADED_TABLES
from shoplens.sources.tables import SCHEMAS, SchemaMismatch, read_table


def _expected(con, name: str, key: str) -> tuple[int, int, int, int]:
    read = con.sql(f"SELECT COUNT(*) FROM {name}").fetchall()[0][0]
    distinct = con.sql(f"SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})").fetchall()[0][0]
    quarantined = con.sql(
        f"""
        WITH d AS (SELECT DISTINCT * FROM {name}),
             k AS (SELECT {key} FROM d WHERE {key} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
        SELECT (SELECT COUNT(*) FROM d WHERE {key} IS NULL)
             + (SELECT COUNT(*) FROM d WHERE {key} IN (SELECT {key} FROM k))
        """
    ).fetchall()[0][0]
    return read, read - distinct, quarantined, distinct - quarantined


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_load_counts_and_clean_keys(spark, data_root, work_dir, tables):
    d = f"{data_root}/{tables}"
    rows = {r.table_name: r for r in load.load_tables(spark, d, "load_test").collect()}
    assert tuple(rows) == LOADED_TABLES
    con = duck(d)
    for name in LOADED_TABLES:
        schema = SCHEMAS[name]
        key = schema.fields[0].name
        r = rows[name]
        assert (r.rows_read, r.rows_repeated, r.rows_quarantined, r.rows_loaded) == _expected(con, name, key)
        clean = spark.table("load_test." + name)
        assert clean.columns == schema.fieldNames()
        assert clean.filter(f"{key} IS NULL").count() == 0
        assert clean.select(key).distinct().count() == clean.count()


def test_rerun_replaces_outputs(spark, data_root, work_dir):
    d = f"{data_root}/odd"
    first = sorted(load.load_tables(spark, d, "load_test").collect())
    second = sorted(load.load_tables(spark, d, "load_test").collect())
    assert first == second
    by_name = {r.table_name: r for r in second}
    assert spark.table("load_test.website_pageviews").count() == by_name["website_pageviews"].rows_loaded


def test_null_repeated_and_conflicting_keys(spark, work_dir):
    # Made-up rows: product 1 twice the same, product 2 under two names, two products without an id.
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (2, "c"), (None, "d"), (None, "d"), (None, "e"), (3, None)]
    spark.createDataFrame(rows, "product_id int, product_name string").selectExpr(
        "product_id", "TIMESTAMP_NTZ '2012-03-19 08:00:00' AS created_at", "product_name"
    ).write.parquet(f"{work_dir}/raw/products.parquet")
    assert load.load_table(spark, f"{work_dir}/raw", "load_test", "products") == ("products", 9, 3, 4, 2)
    assert {(r.product_id, r.product_name) for r in spark.table("load_test.products").collect()} == {(1, "a"), (3, None)}
    held = {(r.product_id, r.product_name, r.reason) for r in spark.table("load_test.products_quarantine").collect()}
    assert held == {
        (2, "b", "conflicting key"), (2, "c", "conflicting key"), (None, "d", "null key"), (None, "e", "null key"),
    }


def test_larger_tables_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(load, "TASK_ROWS", 50)
    # Made-up rows: 500 ids twice each, and one more row delivered 1,000 times.
    raw = spark.range(1000).selectExpr("id % 500 as id", "'a' as name").unionAll(spark.range(1000).selectExpr("-1L as id", "'b' as name"))
    tagged = load.tag_rows(raw)
    assert tagged.rdd.getNumPartitions() == 2000 // 50 + 1
    assert {tuple(r) for r in tagged.collect()} == {(i, "a", 2, None) for i in range(500)} | {(-1, "b", 1000, None)}


def test_schema_mismatch_fails(spark, data_root, work_dir):
    src = os.path.join(data_root, "sf0.001", "products.parquet")
    bad = os.path.join(work_dir, "products.parquet")
    spark.read.parquet(src).selectExpr(
        "CAST(product_id AS STRING) AS product_id", "created_at", "product_name"
    ).write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "products")
    missing = os.path.join(work_dir, "products_missing.parquet")
    spark.read.parquet(src).select("product_id", "created_at").write.parquet(missing)
    with pytest.raises(SchemaMismatch):
        read_table(spark, missing, "products")
