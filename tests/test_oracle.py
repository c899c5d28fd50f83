"""Every job with an SQL statement of its result returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck_views
from threadscope.plans import queries
from threadscope.plans.oracle import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, dataset):
    from tests.conftest import data_root
    base = f"{data_root()}/{dataset}"
    want = duck_views(base).execute(ORACLE_SQL[name]).df()
    got = getattr(queries, name)(spark, base)
    assert_same_rows(got, want)


def test_thread_study_from_files_with_full_threads(spark):
    """The smaller tables hold no post numbered 500 in their message files; sf0.1 does."""
    from tests.conftest import data_root
    base = f"{data_root()}/sf0.1"
    want = duck_views(base).execute(ORACLE_SQL["thread_study_from_files"]).df()
    got = queries.thread_study_from_files(spark, base)
    assert want["value"].notna().any()
    assert_same_rows(got, want)
