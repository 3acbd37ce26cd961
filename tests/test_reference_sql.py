"""Every query that has reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from innkeep import jobs
from innkeep.operators.sql import names, reference_sql

from .compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

ORDERED = {"service_order_counts": 0}


@pytest.mark.parametrize("name", names())
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = rows_of_duck(duck(folder), reference_sql(name))
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected, ORDERED.get(name))
