"""Label rules on single file names and first-row cells."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rigroll.functions.labels import firmware_from_name, kind_of, system_from_host
from rigroll.functions.text import ustrip


@pytest.mark.parametrize(
    "name,expected",
    [
        ("T-1_erisc_v1_7_103.csv", "erisc_v1_7_103"),
        ("T-1_v1_7_103.csv", "v1_7_103"),
        ("v9_9_9_erisc_v1_7_103.csv", "erisc_v1_7_103"),
        ("ERISC_v1_7_103.csv", "v1_7_103"),
        ("dev1_2_3_4.csv", "v1_2_3"),
        ("v1.7.103.csv", None),
        ("V1_7_103.csv", None),
        ("v1_7.csv", None),
        ("x_v12_345_6789_v1_1_1.csv", "v12_345_6789"),
    ],
)
def test_firmware(spark, name, expected):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(firmware_from_name("n")).first()[0] == expected


@pytest.mark.parametrize(
    "test_type,name,expected",
    [
        ("TestType.SERDES_PRBS", "a_data_test.csv", "PRBS"),
        ("TestType.SIMPLE_PACKET", "a_prbs_test.csv", "DATA"),
        ("TestType.OTHER", "a_PRBS_TEST.csv", "PRBS"),
        (None, "a_data_test.csv", "DATA"),
        ("", "a_data_test.csv", "DATA"),
        (None, "data_test_prbs_test.csv", "PRBS"),
        ("testtype.serdes_prbs", "run.csv", None),
        (None, "a_prbs-test.csv", None),
        (" TestType.SERDES_PRBS", "run.csv", None),
    ],
)
def test_kind(spark, test_type, name, expected):
    df = spark.createDataFrame([(test_type, name)], "t string, n string")
    assert df.select(kind_of("t", "n")).first()[0] == expected


@pytest.mark.parametrize(
    "host,expected",
    [
        (" \tnode-1 ", "node-1"),
        ("node-1　", "node-1"),
        ("", None),
        ("   ", None),
        ("NA", None),
        ("nan", None),
        (" NA ", "NA"),
        (None, None),
        ("007", "007"),
        ("Node-1", "Node-1"),
    ],
)
def test_system(spark, host, expected):
    df = spark.createDataFrame([(host,)], "h string")
    assert df.select(system_from_host("h")).first()[0] == expected


def test_strip_matches_python(spark):
    texts = ["\x1c a \x1f", " b ", "\x85c\xa0", "​d​", "e"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(ustrip("t")).collect()]
    assert got == [t.strip() for t in texts]


def test_firmware_order_numeric_then_bare_before_erisc(spark):
    from pyspark.sql import Window

    from rigroll.functions.labels import firmware_sort_key

    versions = ["v2_10_0", "erisc_v2_4_7", "v2_4_7", "v10_0_0", "v2_9_99", "v1_0_" + "9" * 45]
    df = spark.createDataFrame([(v,) for v in versions], "fw string")
    order = Window.orderBy(firmware_sort_key("fw"), "fw")
    got = [r.fw for r in df.withColumn("n", F.row_number().over(order)).orderBy("n").collect()]
    assert got == ["v1_0_" + "9" * 45, "v2_4_7", "erisc_v2_4_7", "v2_9_99", "v2_10_0", "v10_0_0"]
