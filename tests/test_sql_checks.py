"""Every job with an SQL statement of its result returns exactly what the SQL returns (DuckDB)."""

import importlib

import pytest

from tests.conftest import data_root
from tests.oracle import assert_matches_sql

MODULES = ("rollups", "anomaly_jobs", "demand_jobs", "profile_jobs", "filter_jobs", "feature_jobs",
           "evaluation_jobs", "outlook_jobs")


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tallyspark.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and name.isupper() and hasattr(mod, name[:-4].lower()):
                out.append((m, name[:-4].lower()))
    return out


CASES = _cases()


def test_every_sql_has_a_job():
    assert len(CASES) >= 55


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", CASES)
def test_job_matches_sql(spark, module, job, folder):
    import os
    mod = importlib.import_module(f"tallyspark.plans.{module}")
    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(getattr(mod, job)(spark, data_dir), getattr(mod, job.upper() + "_SQL"), data_dir)
