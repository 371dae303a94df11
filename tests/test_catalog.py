"""The published database holds the same rows as the folder, by month, and serves every report."""

from __future__ import annotations

import pytest

from shoplens import jobs
from shoplens.plans import traffic
from shoplens.sources.catalog import MONTH, published_between, save_table
from shoplens.sources.tables import SCHEMAS, shop_tables


@pytest.fixture(scope="module")
def published(spark, odd_dir):
    jobs.storefront_catalog(spark, odd_dir, "catalog_test")
    yield jobs.storefront_catalog(spark, odd_dir, "catalog_test")  # the second run replaces the first
    spark.sql("DROP DATABASE catalog_test CASCADE")


def test_tables_hold_exactly_the_input_rows(spark, odd_dir, published):
    found = {r["table_name"]: r for r in published.collect()}
    assert set(found) == set(SCHEMAS)
    given = shop_tables(spark, odd_dir)
    for name in SCHEMAS:
        table = spark.table(f"catalog_test.{name}")
        assert set(table.columns) - set(given.table(name).columns) == (set() if name == "products" else set(MONTH))
        own = table.select(*given.table(name).columns)
        assert own.exceptAll(given.table(name)).isEmpty() and given.table(name).exceptAll(own).isEmpty()
        assert found[name]["rows"] == given.table(name).count()


@pytest.mark.parametrize("report", ["quarterly_efficiency", "landing_page_conversion", "cross_sell_matrix", "monthly_net_margin"])
def test_reports_open_the_database_by_name(spark, odd_dir, published, report):
    job = getattr(jobs, report)
    assert sorted(map(str, job(spark, "catalog_test").collect())) == sorted(map(str, job(spark, odd_dir).collect()))


def test_a_period_reads_its_months_only(spark, odd_dir, published):
    spring = published_between(spark, "catalog_test", "2013-03-01", "2013-05-20")
    plan = spring.sessions._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(created_yr" in plan
    given = shop_tables(spark, odd_dir)
    inside = given.with_tables(website_sessions=given.sessions.filter("created_at >= '2013-03-01' AND created_at < '2013-05-20'"))
    assert traffic.quarterly_volume(spring).collect()[0]["sessions"] == traffic.quarterly_volume(inside).collect()[0]["sessions"]
    assert spring.products.count() == given.products.count()


def test_tables_of_others_are_left_alone(spark, published):
    spark.range(3).write.saveAsTable("catalog_test.kept")
    with pytest.raises(ValueError):
        save_table(spark.range(1).toDF("id"), "catalog_test", "kept")
    assert spark.table("catalog_test.kept").count() == 3
    with pytest.raises(ValueError):
        save_table(spark.range(1).toDF("id"), "no; name", "kept")
    empty = save_table(spark.range(0).selectExpr("id", "id AS part"), "catalog_test", "empty", ["part"])
    assert empty.count() == 0 and empty.columns == ["id", "part"]
