"""The command line runs jobs against a table folder."""

import tempfile

from logwarden import cli
from tests.conftest import scale


def test_batch_command_writes_the_result(spark):
    out = tempfile.mkdtemp(prefix="cli-test-") + "/by_type"
    assert cli.main(["batch", "alerts_by_type", "--root", scale("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3


def test_freshness_command_fails_when_stale(spark):
    assert cli.main(["check-freshness", "--root", scale("sf0.001"),
                     "--as-of", "2027-06-01 00:00:00"]) == 1
