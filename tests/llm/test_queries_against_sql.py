"""Test text queries against their reference SQL, executed in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from quotelab.llm import queries
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("query", [queries.exact_copy_groups, queries.url_verdicts])
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(queries.get_reference_sql(query.__name__)))
    result = query(spark, sample_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
