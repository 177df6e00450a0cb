"""Jobs on empty tables, tables with a single landing, and files that land again empty."""

from __future__ import annotations

import pytest

from compare import table_root
from rigroll.operators import results as R
from rigroll.plans import consolidate, load
from rigroll.sources.tables import read_table


@pytest.fixture(params=["empty", "one rejected file", "one file"])
def small(spark, scratch, request):
    rows = read_table(spark, table_root("sf0.001"), "result_rows")
    admitted = R.labelled_rows(rows).select("file_name").distinct()
    how = "left_semi" if request.param == "one file" else "left_anti"
    first = rows.join(admitted, "file_name", how).orderBy("landed_at", "row_id").first()
    few = rows.where((rows.file_name == first.file_name) & (rows.landed_at == first.landed_at))
    (rows.limit(0) if request.param == "empty" else few).write.parquet(f"{scratch}/result_rows.parquet")
    return scratch


def test_jobs_run_on_small_tables(spark, small):
    rows = read_table(spark, small, "result_rows").count()
    summaries = consolidate.refresh_summaries(spark, small)
    assert summaries.columns == ["system", "firmware", "kind", "lane", "status", "status_total", "rows"]
    groups = consolidate.consolidate_restart(spark, small).collect()
    counted = sum(r.rows for r in summaries.where("status_total").collect())
    assert counted == sum(g.prbs_rows + g.data_rows for g in groups) <= rows
    assert (counted > 0) == bool(groups)


def test_a_file_landed_again_empty_has_no_rows(spark, scratch):
    def landed(**texts):
        rows = [(f"{name}.csv", len(text), bytearray(text.encode())) for name, text in texts.items()]
        return spark.createDataFrame(rows, "file_name string, bytes long, content binary")

    def loaded(**texts):
        return sorted(r.file_name for r in load.load_results(landed(**texts), scratch).collect())

    assert loaded(a="host\nx\n", b="host\ny\n") == ["a.csv", "b.csv"]
    assert loaded(a="", b="host\ny\n") == ["b.csv"]
    assert loaded(a="", b="host\ny\n") == ["b.csv"]
    assert loaded(a="host\nx\n", b="host\ny\n") == ["a.csv", "b.csv"]
