"""The maintained on-hand and alert tables equal the batch results after any split into batches,
a restart from the checkpoint and a replayed batch."""

import tempfile

from pyspark.sql import functions as F

from stockpulse.operators import stock as S
from stockpulse.sources.schemas import CHANGE_TABLES
from stockpulse.sources.tables import ChangeLogs, read_table
from stockpulse.streaming.inventory import InventoryStateJob, run_inventory_stream
from stockpulse.streaming.topics import to_shared_layout
from tests.compare import _rows


def _split_topics(spark, base_dir, parts, folder):
    """Write each change table as ``parts`` files cut by offset, in per-table folders."""
    for table in CHANGE_TABLES:
        df = read_table(spark, base_dir, table)
        hi = df.agg(F.max("_offset")).first()[0] or 0
        step = hi // parts + 1
        for i in range(parts):
            (df.filter((F.col("_offset") >= i * step) & (F.col("_offset") < (i + 1) * step))
             .coalesce(1).write.mode("overwrite").parquet(f"{folder}/stage{i}/{table}"))


def _copy_stage(spark, folder, i, target):
    for table in CHANGE_TABLES:
        spark.read.parquet(f"{folder}/stage{i}/{table}").coalesce(1).write.mode("append").parquet(f"{target}/{table}")


def _same(a, b):
    cols = list(a.columns)
    assert _rows(a.toPandas(), cols) == _rows(b.select(*cols).toPandas(), cols)


def test_stream_equals_batch_after_restart(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-test-")
    _split_topics(spark, odd_dir, 3, f"{work}/stages")
    live, state = f"{work}/live", f"{work}/state"
    _copy_stage(spark, f"{work}/stages", 0, live)
    run_inventory_stream(spark, live, state, per_table_folders=True)
    for i in (1, 2):
        _copy_stage(spark, f"{work}/stages", i, live)
    job = run_inventory_stream(spark, live, state, per_table_folders=True, max_files_per_trigger=1)
    assert len(job.versions.committed()) >= 3
    batch = S.on_hand(ChangeLogs.load(spark, odd_dir))
    _same(batch, job.current("on_hand").select(*S.ON_HAND_COLUMNS))
    _same(S.low_stock_alerts(batch), job.current("low_stock").select(*S.ALERT_COLUMNS))


def test_replayed_batch_gives_same_tables(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-replay-")
    job = InventoryStateJob(spark, f"{work}/state")
    union = None
    for table in CHANGE_TABLES:
        part = to_shared_layout(read_table(spark, small_dir, table), table)
        union = part if union is None else union.unionByName(part)
    first = union.filter(F.col("_offset") % 2 == 0)
    second = union.filter(F.col("_offset") % 2 == 1)
    job.process(first, 0)
    job.process(second, 1)
    once = job.current("on_hand").toPandas()
    job.process(second, 1)
    again = job.current("on_hand").toPandas()
    cols = list(once.columns)
    assert _rows(once, cols) == _rows(again, cols)
    batch = S.on_hand(ChangeLogs.load(spark, small_dir))
    _same(batch, job.current("on_hand").select(*S.ON_HAND_COLUMNS))
