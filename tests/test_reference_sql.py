"""Every job with reference SQL returns the rows DuckDB computes from the same tables."""

import os

import pytest

from riffcat.plans import  matching_jobs
from riffcat.plans.reference_sql import MERGE_BANDS_WITH_MATCHES_SQL
from tests.conftest import data_root, duck_connect, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_file_matches_reference_and_index_is_dense(spark, folder):
    tables = os.path.join(data_root(), folder)
    df = matching_jobs.run_merge_bands_with_matches(spark, tables)
    columns = [c for c in df.columns if c != "row_index"]
    expected = duck_rows(duck_connect(tables), MERGE_BANDS_WITH_MATCHES_SQL, columns)
    assert spark_rows(df, columns) == expected
    idx = sorted(r.row_index for r in df.select("row_index").collect())
    assert idx == list(range(len(idx)))
