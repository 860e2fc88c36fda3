"""The shared folder: taken from the session, stable across calls, and the
per-application and per-run folders below it."""

from __future__ import annotations

import os

import pytest

from sextant.__main__ import main, resolve
from sextant.plans.stocks import quotes_row_count
from sextant.session import app_dir, job_dir, run_dir, shared_dir


def test_shared_folder_is_stable_and_scoped(spark):
    base = shared_dir(spark)
    assert base == shared_dir(spark)
    app = app_dir(spark)
    assert app.startswith(base) and spark.sparkContext.applicationId in app
    assert job_dir(spark, "x") == job_dir(spark, "x")
    assert run_dir(spark, "x") != run_dir(spark, "x")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_command_line_resolves_and_writes(spark, sf_small, scratch_dir):
    assert resolve("stocks.quotes_row_count") is quotes_row_count
    with pytest.raises(SystemExit):
        resolve("stocks.no_such_job")
    out = os.path.join(scratch_dir, "count")
    main(["stocks.quotes_row_count", sf_small, "--out", out])
    assert spark.read.parquet(out).first()["num_rows"] > 0
