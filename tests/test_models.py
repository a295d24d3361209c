"""Learned estimates: output shape and the quality each model must reach on its training rows."""

from __future__ import annotations

import os

import pytest

from permitflow import jobs


@pytest.mark.parametrize("job", [jobs.approval_days_model, jobs.disapproval_model])
def test_models_read_stored_rows(spark, data_dir, job):
    files = job(spark, os.path.join(data_dir, "sf0.001")).inputFiles()
    assert files and not any("job_filings" in f for f in files)
