"""Reject reasons counted three ways, against plain counting."""

from __future__ import annotations

from collections import Counter

import pytest

from compare import table_root
from rigroll.plans import collect as C
from rigroll.plans import landed as LP


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_breakdowns_match_plain_counts(spark, scale):
    root = table_root(scale)
    bad = {r.file_name: r.reason for r in LP.skip_bad_files(spark, root).collect()}
    owner = {r.landed_name: r.issue_key for r in C.land_winners(spark, root).collect()}
    expected = Counter()
    for r in LP.file_catalog(spark, root).collect():
        reason = r.reject_reason or bad.get(r.file_name)
        if reason:
            expected["reason", reason, None, None] += 1
            expected["ticket", reason, owner[r.file_name], None] += 1
            expected["firmware", reason, None, r.firmware] += 1
    got = LP.reject_reason_summary(spark, root).collect()
    assert {tuple(r)[:4]: r.files for r in got} == expected and len(got) == len(expected)
