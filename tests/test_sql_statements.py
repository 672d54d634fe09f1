"""Every job with a SQL restatement returns exactly that statement's rows."""

import os

import pytest

from panelkit.plans import jobs, views
from panelkit.plans.sql_statements import sql_statements
from tests.compare import assert_same, duck
from tests.conftest import data_dir

ORDERED = {"ordered_rank_report"}
SCALES = ["sf0.01", "odd"]


def _job(name):
    return getattr(jobs, name, None) or getattr(views, name)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(sql_statements()))
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    actual = _job(name)(spark, folder).toPandas()
    expected = duck(folder).sql(sql_statements()[name]).df()
    assert_same(actual, expected, ordered=name in ORDERED)
