"""Every report that ships a plain-SQL statement returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duck
from shoplens import jobs
from shoplens.plans import report_sql, reports_with_sql

# Reports whose SQL sorts on a unique key, so row order is compared too.
SORTED_ON_KEY = {
    "quarterly_efficiency",
    "monthly_efficiency",
    "quarterly_volume_flagged",
    "quarterly_channel_conversion",
    "monthly_repeat_conversion",
}


@pytest.mark.parametrize("name", reports_with_sql())
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, tables):
    data_dir = f"{data_root}/{tables}"
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), report_sql(name), ordered=name in SORTED_ON_KEY)
