"""Each job with a reference statement returns the same rows as DuckDB running it.

Run over the small copy of the tables that holds nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from brewfleet import queries as q
from brewfleet.reference_sql import oracles
from compare import diff, duck_rows, duck_views


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def duck(odd_dir):
    tables = [f[: -len(".parquet")] for f in os.listdir(odd_dir) if f.endswith(".parquet")]
    return duck_views(odd_dir, tables)


@pytest.mark.parametrize("name", sorted(oracles()))
def test_matches_reference(spark, duck, odd_dir, name):
    expected, cols = duck_rows(duck, oracles()[name])
    df = getattr(q, name)(spark, odd_dir)
    assert sorted(df.columns) == sorted(cols)
    problem = diff([r.asDict() for r in df.collect()], expected, df.columns)
    assert problem is None, problem
