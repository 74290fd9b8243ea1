import pytest

from riskfold.__main__ import JOBS, find_job, parameters


def test_every_listed_job_exists():
    assert all(callable(find_job(name)) for name in JOBS)
