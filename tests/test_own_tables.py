"""Tests for rebuilds, retention and queries on job output tables."""

from pathlib import Path

import pytest

from loglantern.queries import upkeep
from tests.building import time_at
from tests.comparing import rows


def test_retention_rejects_directory_without_job_output(spark, empty_dir):
    with pytest.raises(FileNotFoundError, match="no job has written"):
        upkeep.raw_logs_retention(spark, empty_dir)
