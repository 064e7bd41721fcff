"""Results do not depend on how Spark partitions the work."""

import pytest

from logwarden.plans import batch


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("job", [batch.detect_brute_force_job, batch.detect_port_scan_job,
                                 batch.ingest_reconciliation_job, batch.risk_ranking_job,
                                 batch.volume_pivot_job])
def test_same_result_for_any_partition_count(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(job(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and one
