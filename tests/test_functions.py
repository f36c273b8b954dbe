"""Column functions on hand-worked values."""

from pyspark.sql import functions as F

from fleetops.functions.columns import growth_text, max_size_text, pages_to_mb, release_label


def test_file_sizes_in_reporting_units(spark):
    rows = [(255, -1, 10, True), (268435456, 268435456, 8192, False), (-1, 0, 0, False)]
    df = spark.createDataFrame(rows, "size int, max_size int, growth int, is_percent_growth boolean")
    got = [tuple(r) for r in df.select(pages_to_mb("size"), max_size_text("max_size"),
                                       growth_text("growth", "is_percent_growth")).collect()]
    # Pages are 8 KB; whole megabytes truncate toward zero, so -1 page is 0 MB.
    assert got == [(1, "unlimited", "10 %"), (2097152, "2097152", "64 mb"), (0, "0", "0 mb")]


def test_release_labels(spark):
    df = spark.createDataFrame([("13.0.1",), ("10.50.1",), ("9.00.1",), ("14.0.1",), (None,)], "v string")
    assert [r[0] for r in df.select(release_label(F.col("v"))).collect()] == ["2016", "2008", "2005", None, None]
