"""Every job over the Parquet tables equals its result SQL, on two data sets."""

from __future__ import annotations

import pytest

from citypulse.plans import queries, result_sql
from tests.oracle import assert_same_rows, duck

NAMES = sorted(result_sql.BY_QUERY)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(queries, name)(spark, odd_dir)
    assert_same_rows(df, duck(odd_dir), result_sql.BY_QUERY[name])


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_sf001(spark, sf001_dir, name):
    df = getattr(queries, name)(spark, sf001_dir)
    assert_same_rows(df, duck(sf001_dir), result_sql.BY_QUERY[name])
