"""The command-line runner."""

import uuid

import pytest

from blotter.__main__ import main
from blotter.session import shared_dir


def test_runner_writes_a_job_result(spark, sf001):
    out = f"{shared_dir(spark)}/cli-{uuid.uuid4().hex}"
    main(["age.age_band_counts", sf001, "--out", out])
    assert sorted(r.age_group for r in spark.read.parquet(out).collect()) == [
        "Adults", "Elderly", "Kids", "Young Adults"]
    with pytest.raises(Exception):
        main(["age.age_band_counts", sf001, "--out", out])
