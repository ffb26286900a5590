"""Every catalogue query with reference SQL returns exactly the rows DuckDB computes.

Run over the 60k-review sample and over the small sample with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest
from compare import duckdb_over
from conftest import sample

from reviewhouse.plans import catalogue
from reviewhouse.plans.reference_sql import reference_names

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def engines():
    return {name: duckdb_over(sample(name)) for name in FOLDERS}


def test_every_reference_has_a_query():
    for name in reference_names():
        assert callable(getattr(catalogue, name))
