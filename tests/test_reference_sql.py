"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from storeflow import jobs
from storeflow.operators import reference_sql

from conftest import assert_same_rows, duckdb_rows

ORDERED = {"top_products", "revenue_by_channel", "aov_ranking", "product_revenue_margin"}
BATCH = sorted(name for name in reference_sql() if hasattr(jobs, name))


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sql(spark, sf001, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    want = duckdb_rows(sf001, reference_sql()[name])
    assert_same_rows(got, want, ordered=name in ORDERED)


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sql_on_odd_rows(spark, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = [tuple(r) for r in getattr(jobs, name)(spark, odd).collect()]
    want = duckdb_rows(odd, reference_sql()[name])
    assert_same_rows(got, want, ordered=name in ORDERED)
