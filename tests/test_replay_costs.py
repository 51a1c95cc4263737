"""Tests that replay state is partitioned to keep every core busy."""

from tillwatch.streaming import replay


def test_state_partition_count_is_multiple_of_core_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "ROWS_PER_FILE", 10)
    monkeypatch.setattr(replay, "MIN_ROWS_PER_PARTITION", 1)
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(10 * replay.MIN_BATCHES * (n_cores + 1))
    batch_config = replay.replay(df, "id", f"{tmp_path}/source")
    assert batch_config.files_per_batch == n_cores + 1
    assert batch_config.partitions >= n_cores and batch_config.partitions % n_cores == 0
