"""Test scratch storage and crash-safe table updates."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from stationflow import cli
from stationflow.sources import storage
from stationflow.sources.tables import Workspace
from tests.builders import make_dataframe

JANUARY = datetime(2024, 1, 31, 23)
FEBRUARY = datetime(2024, 2, 1)


def rows(spark, *values):
    return make_dataframe(spark, values, "ts timestamp_ntz, v int")


def get_table_dir(stored: DataFrame) -> Path:
    return Path(urlparse(stored.inputFiles()[0]).path).parent


def append(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return stored.unionByName(changes)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialized_df.count() == 3
    assert all(
        urlparse(file).path.startswith(checkpoint_dir)
        for file in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_working_table_retains_only_latest_version(spark):
    table = storage.WorkingTable(spark.range(1), "counter")
    for _ in range(2):
        table.advance(table.rows.selectExpr("id + 1 AS id"))
    table_dir = get_table_dir(table.rows)
    assert table.rows.collect() == [(2,)]
    assert list(table_dir.parent.iterdir()) == [table_dir]


def test_scratch_scope_deletes_its_scratch_tables_and_preserves_results(spark):
    before_scope_df = storage.materialize(spark.range(1), "earlier")
    with storage.scratch_scope():
        scoped_df = storage.materialize(before_scope_df, "passing")
        result_df = Workspace.at(spark).write("result", scoped_df)
    after_scope_df = storage.materialize(result_df, "later")
    assert not get_table_dir(scoped_df).exists()
    assert before_scope_df.count() == result_df.count() == after_scope_df.count() == 1


def test_publish_note_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note")
    storage.publish_note(spark, path, "first")
    with pytest.raises(FileExistsError):
        storage.publish_note(spark, path, "second")
    assert storage.read_text(spark, path) == "first"


def test_merge_rewrites_only_affected_month_partitions(spark, workspace, capsys):
    table = workspace.monthly("values")
    table.merge(rows(spark, (JANUARY, 1), (FEBRUARY, 2)), append)
    january_files = table.read(["2024-01-01"]).inputFiles()
    table.merge(rows(spark, (FEBRUARY, 3)), append, progress=7)

    assert sorted(row.v for row in table.read().collect()) == [1, 2, 3]
    assert sorted(row.v for row in table.read(revision=1).collect()) == [1, 2]
    assert table.read(["2024-01-01"]).inputFiles() == january_files
    assert table.progress == 7
    assert table.superseded_folders() == [
        workspace.path("values/revision=1/part=2024-02-01")
    ]
    assert table.superseded_folders(keep=2) == []
    assert cli.main(["list_superseded", workspace.path("values"), "--keep", "1"]) == 0
    assert capsys.readouterr().out.split() == table.superseded_folders()


def test_replace_can_empty_month_partition(spark, workspace):
    table = workspace.monthly("values")
    table.replace(rows(spark, (JANUARY, 1), (FEBRUARY, 2)))
    table.replace(rows(spark), ["2024-01-01"])
    assert table.read().collect() == [(FEBRUARY, 2)]


def test_merge_interrupted_before_commit_leaves_table_unchanged(
    spark, workspace, stop_at
):
    table = workspace.monthly("values")
    table.replace(rows(spark, (JANUARY, 1)))
    with stop_at(storage, "publish_note"):
        table.merge(rows(spark, (JANUARY, 8), (FEBRUARY, 9)), append)
    assert table.read().collect() == [(JANUARY, 1)]

    table.merge(rows(spark, (JANUARY, 2)), append)
    assert sorted(row.v for row in table.read().collect()) == [1, 2]


def test_reading_missing_table_raises(workspace):
    with pytest.raises(storage.MissingInputError, match="values"):
        workspace.monthly("values").read()
