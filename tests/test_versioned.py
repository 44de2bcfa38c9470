"""Tests for atomic replace, append and merge operations on versioned tables."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loglantern.sinks import versioned
from loglantern.sinks.versioned import VersionedTable
from tests.building import make_df
from tests.comparing import assert_same_rows


@pytest.fixture
def target(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), "part")


@pytest.fixture
def make(spark):
    def build_df(*pairs):
        return make_df(
            spark, [{"part": part, "n": n} for part, n in pairs], "part int, n int"
        )

    return build_df


def test_reading_unwritten_table_raises_unless_schema_is_given(target, make):
    with pytest.raises(FileNotFoundError):
        target.read()
    assert target.read(make().schema).count() == 0


def test_replace_does_not_affect_earlier_snapshot(target, make):
    target.replace(make((1, 10), (2, 20)))
    snapshot_df = target.read()
    assert target.replace(make((-3, 30))) == 1
    assert_same_rows(snapshot_df, [(1, 10), (2, 20)])
    assert_same_rows(target.read(), [(-3, 30)])


def test_unused_paths_are_safe_to_delete(spark, target, make):
    target.replace(make((1, 10)))
    idle_reader = VersionedTable(spark, target.path)
    idle_reader.read()
    other_writer = VersionedTable(spark, target.path, "part")
    other_writer.replace(make((2, 20)))
    other_writer.append(make((3, 30)))

    load_dir, *manifests = map(Path, target.unused_paths())
    assert len(manifests) == 2
    shutil.rmtree(load_dir)
    for manifest in manifests:
        manifest.unlink()
    assert_same_rows(idle_reader.read(), [(2, 20), (3, 30)])
    assert target.unused_paths() == []


def test_failed_write_leaves_table_unchanged_and_can_be_retried(target, make):
    target.replace(make((1, 10)))
    with pytest.raises(PySparkException, match="made to fail"):
        target.append(
            make((1, 11)).withColumn("n", F.raise_error("made to fail").cast("int"))
        )
    assert_same_rows(target.read(), [(1, 10)])
    target.append(make((1, 11)))
    assert_same_rows(target.read(), [(1, 10), (1, 11)])


def test_merge_rewrites_only_affected_partitions(target, make):
    def sum_by_partition(existing_df, updates_df):
        return (
            existing_df.union(updates_df)
            .groupBy("part")
            .agg(F.sum("n").cast("int").alias("n"))
        )

    target.merge(make((1, 10), (2, 20)), sum_by_partition)
    unaffected_files = target.read(only=[1]).inputFiles()
    assert target.merge(make((2, 5), (3, 7)), sum_by_partition) == 2
    assert_same_rows(target.read(), [(1, 10), (2, 25), (3, 7)])
    assert target.read(only=[1]).inputFiles() == unaffected_files
    assert all(path.endswith(".json") for path in target.unused_paths())


def test_reader_sees_commits_from_another_writer(spark, target, make):
    reader = VersionedTable(spark, target.path)
    for n in (1, 2):
        target.replace(make((1, n)))
        assert_same_rows(reader.read(), [(1, n)])


def test_has_batch_detects_last_batch_and_raises_on_lost_checkpoint(target, make):
    assert not target.has_batch(0)
    target.append(make((1, 1)), batch_id=5)
    target.replace(target.read())
    assert target.has_batch(5)
    assert not target.has_batch(6)
    with pytest.raises(RuntimeError, match="checkpoint"):
        target.has_batch(0)


def test_repeated_appends_are_compacted_without_data_loss(target, make, monkeypatch):
    monkeypatch.setattr(versioned, "FAN_IN", 4)
    for batch_id in range(26):
        target.append(make((1, batch_id)), batch_id)
        assert len(target.current().folders) <= 6 and target.has_batch(batch_id)
    assert_same_rows(target.read(), [(1, n) for n in range(26)])
    assert len(list(Path(target.path).glob("table_load=*"))) <= 10
    assert len(list(Path(target.path).glob("_versions/*.json"))) == 2


def test_writer_deletes_only_its_own_superseded_loads(spark, target, make):
    VersionedTable(spark, target.path, "part").replace(make((1, 0), (2, 0)))
    previous_run_df = target.read()
    for n in range(1, 7):
        target.replace(make((1, n)), only=[1])
    assert (
        len(list(Path(target.path).glob("table_load=*")))
        == 2 + versioned.RETAINED_VERSIONS
    )
    target.free_space()
    assert len(list(Path(target.path).glob("table_load=*"))) == 2
    assert_same_rows(previous_run_df, [(1, 0), (2, 0)])
    assert_same_rows(target.read(), [(1, 6), (2, 0)])
