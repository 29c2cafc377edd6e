"""Every job with reference SQL returns exactly the rows DuckDB computes, on two inputs."""

import os

import pytest

from compare import diff, duck
from fleetwatch import jobs
from fleetwatch.sql import ORACLES


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    spark_only, duck_only = diff(getattr(jobs, name)(spark, data_dir), duck(data_dir), ORACLES[name])
    assert not spark_only and not duck_only, (list(spark_only.items())[:3], list(duck_only.items())[:3])
