import shutil

import pyspark.sql.functions as F
import pytest
from pyspark.errors import AnalysisException

from cyclestat.plans import readings as plans
from cyclestat.streaming import readings as stream


def _landing(spark, root, folder, n_files):
    """Feed lines split into files by arrival order, as a feed would deliver them."""
    raw = plans.raw_feed(spark, root)
    bounds = raw.select(F.percentile_approx(F.unix_micros(F.col("recorded_at").cast("timestamp")),
                                            [i / n_files for i in range(1, n_files)]).alias("q")).first()["q"]
    t = F.unix_micros(F.col("recorded_at").cast("timestamp"))
    bucket = sum((t > b).cast("int") for b in bounds)
    tagged = raw.withColumn("_part", bucket)
    for i in range(n_files):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part_{i:03d}")
    return f"{folder}/part_*"


def test_stream_equals_batch_load_across_restarts(spark, small_root, tmp_path):
    source = _landing(spark, small_root, str(tmp_path / "landing"), 6)
    target, quarantine, ckpt = (str(tmp_path / x) for x in ("target", "quarantine", "ckpt"))
    # First run: two files per batch, stopped after the data available then.
    q = stream.start_readings_stream(spark, source, target, quarantine, ckpt, files_per_batch=2)
    q.awaitTermination()
    # A restart with the same checkpoint sees nothing new and changes nothing.
    q = stream.start_readings_stream(spark, source, target, quarantine, ckpt, files_per_batch=1)
    q.awaitTermination()
    got = stream.read_target(spark, target)
    want = plans.readings(spark, small_root)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    bad = spark.read.parquet(quarantine).select("reading_id", "reason").distinct()
    assert bad.count() == plans.quarantine_readings(spark, small_root).count()


def test_replayed_batch_changes_nothing(spark, small_root, tmp_path):
    raw = plans.raw_feed(spark, small_root)
    target, quarantine, staging = (str(tmp_path / x) for x in ("t", "q", "s"))
    stream.upsert_batch(raw, 0, target, quarantine, staging)
    first = sorted(stream.read_target(spark, target).collect())
    for batch_id in (0, 1):  # a replay, and the same lines in a later batch
        stream.upsert_batch(raw, batch_id, target, quarantine, staging)
        assert sorted(stream.read_target(spark, target).collect()) == first


def test_stop_during_the_overwrite_loses_no_month(spark, small_root, tmp_path, monkeypatch):
    raw = plans.raw_feed(spark, small_root)
    early = F.pmod(F.xxhash64("reading_id"), F.lit(2)) == 0
    target, quarantine, staging = (str(tmp_path / x) for x in ("t", "q", "s"))
    stream.upsert_batch(raw.where(early), 0, target, quarantine, staging)

    def stop_halfway(rows, target):
        shutil.rmtree(next((tmp_path / "t").glob("month=*")))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(stream, "_replace_months", stop_halfway)
        with pytest.raises(RuntimeError):
            stream.upsert_batch(raw.where(~early), 1, target, quarantine, staging)
    stream.upsert_batch(raw.where(~early), 1, target, quarantine, staging)
    want = sorted(plans.readings(spark, small_root).collect())
    assert sorted(stream.read_target(spark, target).collect()) == want


def test_unreadable_target_stops_the_batch(spark, small_root, tmp_path):
    """A stored table with other columns must not be replaced by the batch."""
    target = str(tmp_path / "target")
    spark.sql("SELECT 1 AS other, '2018-01' AS month").write.partitionBy("month").parquet(target)
    batch = plans.raw_feed(spark, small_root)
    with pytest.raises(AnalysisException):
        stream.upsert_batch(batch, 0, target, str(tmp_path / "quarantine"), str(tmp_path / "staging"))
    assert spark.read.parquet(target).count() == 1


def test_feed_stored_as_a_folder_of_files(spark, small_root, tmp_path):
    plans.raw_feed(spark, small_root).repartition(3).write.parquet(str(tmp_path / "bike_hourly.parquet"))
    got = stream.stream_hourly_readings(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(got.collect()) == sorted(plans.readings(spark, small_root).collect())
