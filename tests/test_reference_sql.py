"""Each query that has a reference SQL statement returns exactly its rows.

The statements are run by DuckDB over the same Parquet tables, on the
smallest snapshot and on the small copy with nulls, repeats and odd keys.
"""

import pytest
from helpers import duck_rows, rows

from tessera.plans import queries as Q
from tessera.plans.reference_sql import reference_sql

STATEMENTS = reference_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    location = str(data_dir / folder)
    got = rows(getattr(Q, name)(spark, location))
    want = duck_rows(location, STATEMENTS[name])
    assert got == want
    if folder == "sf0.001" and name != "id_range_overlaps":
        assert got, f"{name} is empty on the snapshot"
