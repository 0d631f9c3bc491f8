"""Every report job agrees with its reference SQL (run in DuckDB) on the same tables."""

from __future__ import annotations

import pytest

import oracle
from marketframe import jobs
from marketframe.plans import sql as reference_sql

NAMES = reference_sql.available()
# Reports whose default parameters find no rows in these tables; they are
# still compared, but must not be the only evidence a report works.
MAY_BE_EMPTY = {"bars_in_range", "lagging_pairs", "missing_currencies", "plan_gap_fetch", "resample_1m_to_1h",
                "resample_4h_to_1d"}


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def con(folder):
    return oracle.duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    ok, msg = oracle.compare(df, con, reference_sql.load(name), oracle.DIGITS.get(name, 9))
    assert ok, msg
    if name not in MAY_BE_EMPTY:
        assert df.limit(1).count() == 1, "expected rows"
