"""Every query with reference SQL returns the same rows as DuckDB running that SQL, on the
smallest scale and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from frames import assert_same_rows
from oracles import PAIRS, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, folder, name):
    query, sql = PAIRS[name]
    got = [tuple(r) for r in query(spark, folder).collect()]
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(got, expected)
