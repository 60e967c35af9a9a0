"""Merging small files keeps every row, writes nothing twice and survives a stop at any point."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bondmart.sinks import compaction, raw_layer
from bondmart.sources.tables import read_parquet, read_table

from .conftest import bag, data_dir

TARGET = 100_000


@pytest.fixture
def layer(spark, tmp_path):
    """Four landing days of up to twenty files each, one day far larger than the others."""
    raw = read_table(spark, data_dir("sf0.001"), "raw_history")
    days = [r[0] for r in raw.groupBy("load_date").count().orderBy("count", ascending=False).limit(4).collect()]
    raw = raw.where(raw.load_date.isin(days))
    large = read_table(spark, data_dir("sf0.01"), "raw_history").withColumn("load_date", F.lit(days[0]))
    raw = raw.union(large)
    raw_layer.overwrite_days(raw.repartition(20), str(tmp_path / "raw"))
    return str(tmp_path / "raw"), str(tmp_path / "work"), days


def files(layer: str) -> dict[str, set]:
    return {p.name[-10:]: {(f.name, f.stat().st_size) for f in p.glob("*.parquet")} for p in Path(layer).glob("load_date=*")}


def rows(spark, layer: str):
    return bag(read_parquet(spark, layer, "raw_history").collect())


def test_few_files_and_all_rows(spark, layer):
    path, work, days = layer
    before = rows(spark, path)
    assert compaction.compact_layer(spark, path, work, TARGET) == sorted(days)
    after = files(path)
    assert rows(spark, path) == before
    large = [size for _, size in after.pop(str(days[0]))]
    assert len(large) > 1 and all(TARGET / 2 <= size <= 2 * TARGET for size in large)
    assert {len(found) for found in after.values()} == {1}
    after = files(path)
    assert compaction.compact_layer(spark, path, work, TARGET) == []
    assert files(path) == after and not list(Path(work).iterdir())


def test_days_are_written_without_sorting(spark, layer, monkeypatch):
    """Sorting holds a file's rows in memory; a task that writes one day needs none."""
    path, work, _ = layer
    write, seen = compaction.overwrite_days, []

    def watched(days, target):
        held = days.groupBy(F.spark_partition_id()).agg(F.count_distinct("load_date").alias("days"))
        seen.append((held.agg(F.max("days")).first()[0], spark.conf.get(compaction.OPEN_FILES)))
        write(days, target)

    before = spark.conf.get(compaction.OPEN_FILES)
    monkeypatch.setattr(compaction, "overwrite_days", watched)
    compaction.compact_layer(spark, path, work, TARGET)
    assert seen == [(1, "1")] and spark.conf.get(compaction.OPEN_FILES) == before


@pytest.mark.parametrize("written", [False, True])
def test_stop_while_days_are_replaced(spark, layer, monkeypatch, written):
    """One day is gone, one has lost a file; the others are old, or one of them is new already."""
    path, work, days = layer
    before = rows(spark, path)
    write = compaction._write_back

    def stop(spark, copy, target, wanted, size):
        if written:
            write(spark, copy, target, [days[2]], size)
        shutil.rmtree(Path(path, f"load_date={days[0]}"))
        next(Path(path, f"load_date={days[1]}").glob("*.parquet")).unlink()
        raise InterruptedError

    monkeypatch.setattr(compaction, "_write_back", stop)
    with pytest.raises(InterruptedError):
        compaction.compact_layer(spark, path, work, TARGET)
    monkeypatch.undo()
    assert compaction.restore_days(spark, path, work, TARGET) == sorted(days[:2])
    assert rows(spark, path) == before
    compaction.compact_layer(spark, path, work, TARGET)
    assert rows(spark, path) == before
    assert compaction.compact_layer(spark, path, work, TARGET) == []
