"""Tables in buckets: a batch reads and rewrites only what it touches, and buckets grow in number."""

from __future__ import annotations

import os

from compare import normalise, table_root
from rigroll.operators import results as R
from rigroll.plans import consolidate as K
from rigroll.sources import versions


def test_growing_buckets_keep_current_rows(spark, scratch):
    rows = spark.read.parquet(f"{table_root('sf0.001')}/result_rows.parquet")
    job = K.IncrementalConsolidation(spark, scratch, rows_per_bucket=300)
    counts = []
    for b, cond, last in K.landed_at_batches(rows, 3):
        assert job.apply(b, rows.where(cond), export=False, until=last)
        assert not job.apply(b, rows.where(cond), export=False, until=last)
        counts.append(job._last().buckets["count"])
    assert counts == sorted(counts) and counts[0] < counts[-1]
    assert normalise(job.current(rows).collect()) == normalise(R.current_rows(rows).select(rows.columns).collect())


def test_a_version_that_was_not_finished_is_never_read(spark, scratch):
    assert versions.read_latest(spark, f"{scratch}/t") is None
    versions.write_version(spark.range(3), f"{scratch}/t")
    os.makedirs(f"{scratch}/t/v=99999999999999999999-stopped/_temporary")
    assert versions.read_latest(spark, f"{scratch}/t").count() == 3
