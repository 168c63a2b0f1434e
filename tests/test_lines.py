"""Line endings of delivered text files."""

from __future__ import annotations

from namewatch.sources.lines import strip_cr


def test_one_trailing_carriage_return_goes(spark):
    rows = spark.createDataFrame([("a\r",), ("a\r\r",), ("a\rb",), ("",)], "line string")
    assert [r[0] for r in rows.select(strip_cr()).collect()] == ["a", "a\r", "a\rb", ""]
