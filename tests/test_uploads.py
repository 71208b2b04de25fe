"""Complete uploads: the same files whichever stream runs ahead, however they are cut, and after a stop."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pointcluster.streaming import uploads

START = datetime(2026, 3, 1)
MANIFEST = "file_name string, uploaded_at timestamp, declared_lines long"
LINES = "file_name string, line_no long, line string, received_at timestamp"


def rows(df):
    return [tuple(r) for r in df.collect()]


def at(minutes):
    return START + timedelta(minutes=minutes)


# Uploads made up for the test: a.csv is complete with its third line of four, b.csv lacks one, c.csv and e.csv
# declare nothing or no lines, d.csv isn't listed.
FILES = [("a.csv", at(100), 3), ("b.csv", at(5), 3), ("c.csv", at(6), None), ("e.csv", at(7), 0)]
CAME = [("a.csv", 1, "1,1,x", at(1)), ("b.csv", 1, "2,2,x", at(2)), ("a.csv", 2, "1,2,x", at(90)), ("d.csv", 1, "3,3,x", at(91)),
        ("b.csv", 2, "2,3,x", at(92)), ("a.csv", 3, "1,3,x", at(170)), ("c.csv", 1, "4,4,x", at(171)), ("a.csv", 4, "1,4,x", at(172))]
WANT = {("a.csv", 3, 4, at(170)), ("b.csv", 3, 2, None), ("c.csv", None, 1, None), ("e.csv", 0, 0, at(7))}


class Landed:
    """Two landing folders, and the query over them."""

    def __init__(self, spark, base):
        self.spark, self.base, self.out = spark, base, f"{base}/out"
        self.land([], [])

    def land(self, files, lines):
        self.spark.createDataFrame(files, MANIFEST).write.mode("append").parquet(f"{self.base}/files")
        self.spark.createDataFrame(lines, LINES).write.mode("append").parquet(f"{self.base}/lines")

    def run(self):
        files = self.spark.readStream.schema(MANIFEST).parquet(f"{self.base}/files")
        lines = self.spark.readStream.schema(LINES).parquet(f"{self.base}/lines")
        uploads.release_complete_uploads(files, lines, self.out, f"{self.base}/checkpoint").awaitTermination()

    def released(self):
        return sorted((r.file_name, r.line_no) for r in uploads.released_lines(self.spark, self.out).collect())


@pytest.mark.parametrize("cuts", [[(4, 8)], [(4, 0), (0, 3), (0, 5)], [(0, 7), (4, 0), (0, 1)]], ids=["together", "manifest first", "lines first"])
def test_any_order_and_cut_gives_the_same(spark, scratch, cuts):
    landed, files, lines = Landed(spark, scratch), list(FILES), list(CAME)
    for n_files, n_lines in cuts:
        landed.land(files[:n_files], lines[:n_lines])
        files, lines = files[n_files:], lines[n_lines:]
        landed.run()
    assert set(rows(uploads.uploads(spark, landed.out))) == WANT
    assert landed.released() == [("a.csv", n) for n in (1, 2, 3, 4)]


def test_a_stop_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    """The query stops after it wrote released lines but before it noted them, and goes on later."""
    landed = Landed(spark, scratch)
    landed.land(FILES, CAME[:5])
    landed.run()
    assert landed.released() == []

    def stop(*_):
        raise RuntimeError("stopped by the test")

    landed.land([], CAME[5:7])
    with monkeypatch.context() as patch:
        patch.setattr(uploads, "times_of_last_declared", stop)
        with pytest.raises(Exception, match="stopped by the test"):
            landed.run()
    assert landed.released() == []
    landed.land([], CAME[7:])
    landed.run()
    assert set(rows(uploads.uploads(spark, landed.out))) == WANT
    assert landed.released() == [("a.csv", n) for n in (1, 2, 3, 4)]
