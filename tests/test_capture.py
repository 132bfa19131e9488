"""A capture that stops between its snapshots and the stream loses and doubles nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from stockpulse.operators.changes import current_rows
from stockpulse.sources.schemas import ROW_COLUMNS
from stockpulse.sources.tables import read_table
from stockpulse.streaming.capture import TableCapture, capture_report
from tests.compare import _rows

TABLES = ("product_changes", "bin_changes")


def test_capture_resumes_after_each_step(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="capture-")
    logs = {t: read_table(spark, odd_dir, t) for t in TABLES}
    starts = {t: log.agg(F.max("_offset")).first()[0] // 2 for t, log in logs.items()}

    def snapshot(table):
        # Each call stands for a new run of the job.
        TableCapture(spark, root, TABLES).snapshot(table, current_rows(logs[table].where(F.col("_offset") < starts[table])), starts[table])

    snapshot("product_changes")
    with pytest.raises(RuntimeError, match="bin_changes"):
        TableCapture(spark, root, TABLES).follow(odd_dir)
    for table in TABLES:
        snapshot(table)
    for _ in range(2):
        TableCapture(spark, root, TABLES).follow(odd_dir)
    capture = TableCapture(spark, root, TABLES)
    for table, log in logs.items():
        columns = [c for c, _ in ROW_COLUMNS[table]]
        assert _rows(capture.current(table).toPandas(), columns) == _rows(current_rows(log).select(*columns).toPandas(), columns)
    written = capture_report(capture.changes())
    assert written.groupBy("source_table", "id", "source_offset").count().where("count > 1").isEmpty()
    later = sum(log.where(F.col("_offset") >= starts[t]).select("_offset").distinct().count() for t, log in logs.items())
    assert written.where("source_offset IS NOT NULL").count() == later > 0
