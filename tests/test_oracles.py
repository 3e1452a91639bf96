"""Each named query equals its DuckDB statement on the small and the odd tables."""

import pytest

from oracle_cases import CASES, as_bag, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_oracle(spark, request, folder, name):
    table_dir = request.getfixturevalue(folder)
    query, sql = CASES[name]
    got = as_bag(map(tuple, query(spark, table_dir).collect()))
    expected = as_bag(duck(table_dir, sql))
    assert got == expected
