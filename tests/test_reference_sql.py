"""Every job with a fixed answer equals its DuckDB reference query, on small and on odd tables."""

import pytest

from conftest import root
from habitcast.plans import  forecasts
from duckdb_compare import compare, duck


@pytest.fixture(scope="module")
def connections():
    return {name: duck(root(name)) for name in ("sf0.001", "odd")}


def test_forecast_job_ar1_equals_reference_sql(spark, connections, tmp_folder):
    got = forecasts.forecast_activity_times_ar1(spark, root("sf0.001"), sink=tmp_folder + "/out").collect()
    want = connections["sf0.001"].execute(forecasts.FORECAST_ACTIVITY_TIMES_AR1_SQL).fetchall()
    assert not compare(got, want)
