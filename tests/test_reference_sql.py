"""Every query with reference SQL returns the SQL's rows, on two sample folders.

The ``odd`` folder holds NULLs, repeated rows and repeated keys in every table.
"""

from __future__ import annotations

import pytest

from martwright import jobs
from martwright.plans.sql import oracle_queries
from tests.conftest import assert_same_rows, duck_views

QUERIES = sorted(oracle_queries())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, folder, name):
    frame = getattr(jobs, name)(spark, folder)
    duck = duck_views(folder).sql(oracle_queries()[name])
    assert frame.columns == [c.lower() for c in duck.columns]
    assert_same_rows(frame.collect(), duck.fetchall())
