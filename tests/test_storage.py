"""Tests for versioned table releases and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from hazemart.concurrency import run_concurrently
from hazemart.files import Location
from hazemart.scratch import materialize, scratch_scope, get_checkpoint_dir
from hazemart.sources.releases import PartitionedTable, TableSet
from tests.support import get_physical_plan, rows_of


def add_up(rows):
    return rows.groupBy("year").agg(F.sum("n").alias("n"))


def test_reads_latest_release(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        tables.read()
    for version in range(1, 20):
        tables.publish_empty({"table": spark.range(0).toDF(f"column_{version}").schema})
        assert tables.read()["table"].columns == [f"column_{version}"]


def test_publish_rejects_different_table_names(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.publish({"facts": spark.range(3)})
    with pytest.raises(ValueError, match="holds other tables"):
        tables.publish({"report": spark.range(1)})
    assert tables.read()["facts"].count() == 3


def test_release_file_is_never_overwritten(spark, tmp_path):
    release_file = Location(spark, f"{tmp_path}/1.json")
    release_file.create_text("first")
    with pytest.raises(FileExistsError):
        release_file.create_text("second")
    assert release_file.read_text() == "first"


@pytest.mark.parametrize("shelf_size", [1, 100])
def test_replace_affects_only_target_partitions_and_evolves_schema(
    spark, tmp_path, shelf_size
):
    table = PartitionedTable(spark, str(tmp_path), "year", shelf_size)
    table.overwrite(
        spark.createDataFrame([(2001, 1), (2002, 2), (2003, 3)], "year int, n int")
    )
    snapshot_df = table.read()
    evolved_df = spark.createDataFrame(
        [(2002, 20, "a"), (2004, 40, "b")], "year int, n int, added string"
    )
    table.replace([2002, 2003, 2004], evolved_df)
    table.replace([2004], evolved_df.limit(0))
    assert rows_of(table.read()) == [(2001, 1, None), (2002, 20, "a")]
    assert rows_of(snapshot_df) == [(2001, 1), (2002, 2), (2003, 3)]
    assert table.superseded() == []
    table.replace([2002, 2003], evolved_df.limit(0))
    assert [spark.read.parquet(path).count() for path in table.superseded()] == [2]


def test_merge_prunes_partitions_and_shuffles_only_changed_keys(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(spark, str(tmp_path), "year")
    df = spark.createDataFrame(
        [(2001, "a", 1), (2002, "a", 2), (2002, None, 3)],
        "year int, key string, n long",
    )
    table.overwrite(df)
    # Corrupt the 2001 partition so the merge fails if it is not pruned.
    next(tmp_path.glob("*/shelf=2001/*.parquet")).write_bytes(b"unreadable")
    plans, original_replace = [], table.replace
    monkeypatch.setattr(
        table,
        "replace",
        lambda *args: plans.append(get_physical_plan(args[1]))
        or original_replace(*args),
    )

    table.merge(
        df.filter("n = 3"),
        ["key"],
        lambda union_df: union_df.groupBy("year", "key").agg(F.sum("n").alias("n")),
    )
    assert rows_of(table.read([2002])) == [(2002, "a", 2), (2002, None, 6)]
    unchanged_plan = plans[0].rpartition("\n   +- ")[2]
    assert (
        "LeftAnti" in unchanged_plan
        and "LeftSemi" not in unchanged_plan
        and "Exchange hash" not in unchanged_plan
    )


def test_merge_is_idempotent_per_batch_id(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "year")
    changes_df = spark.createDataFrame([(2001, 1)], "year int, n long")
    table.merge(changes_df.limit(0), [], add_up, batch_id=0)
    for batch_id in (1, 1, 2, 2, 1):
        table.merge(changes_df, [], add_up, batch_id)
    assert rows_of(table.read()) == [(2001, 2)]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(rows):
        return Path(urlparse(rows.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(3)))
        )
        assert scoped_file.exists()
    assert (unscoped_file.exists(), scoped_file.exists()) == (True, False)
    assert unscoped_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=spark_context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
