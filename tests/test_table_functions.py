"""The SQL table functions return the DataFrame reports' rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from conftest import data_root
from salespulse.plans import monthly
from salespulse.plans.sql_functions import register_table_functions
from salespulse.sources.tables import Sources

AS_OF = dt.date(2025, 11, 15)


@pytest.fixture(scope="module")
def setup(spark):
    src = Sources(spark, os.path.join(data_root(), "odd"))
    names = register_table_functions(spark, src.employees, src.deals, src.interregional, prefix="t_", today=AS_OF)
    return src, names


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_activity_function_with_date_without_date_and_null(spark, setup):
    src, names = setup
    expected = bag(monthly.agent_month_activity(src.employees, src.deals, src.interregional, AS_OF))
    f = names["agent_month_activity"]
    assert bag(spark.sql(f"SELECT * FROM {f}(DATE '2025-11-15')")) == expected
    assert bag(spark.sql(f"SELECT * FROM {f}()")) == expected
    assert bag(spark.sql(f"SELECT * FROM {f}(NULL)")) == expected
    october = bag(monthly.agent_month_activity(src.employees, src.deals, src.interregional, dt.date(2025, 11, 2)))
    assert bag(spark.sql(f"SELECT * FROM {f}(DATE '2025-11-02')")) == october


def test_deal_details_function(spark, setup):
    src, names = setup
    expected = bag(monthly.deal_details(src.employees, src.deals, src.interregional, AS_OF, "pattern"))
    assert bag(spark.sql(f"SELECT * FROM {names['deal_details_pattern']}()")) == expected


def test_tenure_pivot_function(spark, setup):
    src, names = setup
    expected = bag(monthly.tenure_pivot_report(src.employees, src.deals, src.interregional, AS_OF, "all"))
    result = spark.sql(f"SELECT * FROM {names['tenure_pivot_all']}()")
    assert bag(result) == expected
    assert all(t == "bigint" for _, t in result.dtypes[4:])
