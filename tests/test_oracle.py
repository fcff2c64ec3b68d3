"""Every job with reference SQL matches it on the regular and the odd (dirty) tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duckdb_rows, spark_rows
from tests.conftest import data_dir
from tests.oracle_cases import CASES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    assert_same(spark_rows(job(spark, root)), duckdb_rows(root, sql))
