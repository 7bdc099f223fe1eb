"""Versioned Parquet tables with atomic commits.

Overwriting a directory in place exposes partial data to readers and loses the old table if the job fails. Instead,
each write goes to a new revision directory and is committed by a small numbered manifest (a release) that lists the
current revisions. Nothing changes until it exists, so failed jobs can be rerun. Files are never modified or deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazemart.concurrency import map_concurrently
from hazemart.files import Location
from hazemart.operators.joins import lookup_join
from hazemart.scratch import materialize, scratch_scope


class VersionedDirectory:
    """A directory versioned by release manifests numbered from 1. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def exists(self) -> bool:
        """Return whether any release has been committed."""
        return not self._is_absent(1)

    def superseded(self) -> list[str]:
        """List the old and uncommitted revision directories that the current release does not reference.

        They are safe to delete once no job is writing and no reader still has them open.
        """
        paths = {
            f"{self.root}/{name}" for name in Location(self.spark, self.root).names()
        }
        referenced_paths = set(map(self._folder, self._current()["revisions"]))
        return sorted(
            path
            for path in paths - referenced_paths
            if path.startswith(self._folder(""))
        )

    def _folder(self, revision: str) -> str:
        return f"{self.root}/revision={revision}"

    def _release_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/releases/{version:010d}.json")

    def _is_absent(self, version: int) -> bool:
        return not self._release_file(version).exists()

    def _latest(self) -> dict:
        """Return the latest manifest, or number 0 if there is none. Exponential search avoids a directory listing."""
        upper_bound = 1
        while not self._is_absent(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_absent
            )
            - 1
        )
        return (
            json.loads(self._release_file(version).read_text())
            if version
            else {"number": 0}
        )

    def _current(self) -> dict:
        manifest = self._latest()
        if not manifest["number"]:
            raise FileNotFoundError(f"Nothing has been stored in {self.root}")
        return manifest

    def _release(self, previous: dict, **content) -> None:
        version = previous["number"] + 1
        self._release_file(version).create_text(
            json.dumps({"number": version, **content})
        )


class TableSet(VersionedDirectory):
    """A set of named tables replaced atomically: readers see either all the old tables or all the new ones."""

    def publish(self, *stages: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace all tables and return them as stored. Stages run in order; each writes its tables concurrently."""
        with self.drafted(*stages) as tables:
            return tables

    @contextmanager
    def drafted(
        self, *stages: Mapping[str, DataFrame]
    ) -> Iterator[dict[str, DataFrame]]:
        """Like ``publish``, but yield the written tables first and commit only if the ``with`` block succeeds."""
        schemas = {
            name: df.schema.jsonValue()
            for stage in stages
            for name, df in stage.items()
        }
        previous = self._replaceable_by(schemas)
        revision = _new_revision_id()

        def write_table(table: tuple[str, DataFrame]) -> None:
            name, df = table
            df.write.parquet(f"{self._folder(revision)}/{name}")

        for stage in stages:
            map_concurrently(self.spark, write_table, stage.items())
        pending_manifest = {"revisions": [revision], "schemas": schemas}
        yield self._tables_of(pending_manifest)
        self._release(previous, **pending_manifest)

    def publish_empty(self, schemas: Mapping[str, StructType]) -> None:
        """Replace all tables with empty tables of the given schemas."""
        json_schemas = {name: schema.jsonValue() for name, schema in schemas.items()}
        self._release(self._replaceable_by(schemas), revisions=[], schemas=json_schemas)

    def read(self) -> dict[str, DataFrame]:
        """Return a snapshot of the current tables by name. Later commits do not affect it."""
        return self._tables_of(self._current())

    def _tables_of(self, manifest: dict) -> dict[str, DataFrame]:
        return {
            name: self.spark.read.schema(StructType.fromJson(schema)).parquet(
                *[
                    f"{self._folder(revision)}/{name}"
                    for revision in manifest["revisions"]
                ]
            )
            for name, schema in manifest["schemas"].items()
        }

    def _replaceable_by(self, table_names: Iterable[str]) -> dict:
        """The latest release, unless it holds other tables: a mistyped folder must not retire a warehouse."""
        manifest = self._latest()
        if manifest["number"] and set(manifest.get("schemas", ())).isdisjoint(
            table_names
        ):
            raise ValueError(
                f"{self.root} holds other tables; give each output its own folder"
            )
        return manifest


def publish_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Publish ``df`` as the only table of a ``TableSet`` and return it as stored."""
    return TableSet(df.sparkSession, root).publish({name: df})[name]


class PartitionedTable(VersionedDirectory):
    """A table partitioned by a non-null integer column, with support for overwriting individual partitions.

    The column should have low cardinality, such as months. Each range of ``shelf_size`` consecutive values shares a
    ``shelf`` subdirectory, and small partitions also share files. For yyyyMM values, 100 gives a subdirectory per year.
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_column: str, shelf_size: int = 1
    ):
        super().__init__(spark, root)
        self.partition = partition_column
        self.shelf_size = shelf_size

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions, pruning the ``shelf`` directories that are not needed."""
        manifest = self._current()
        partition = F.col(self.partition)
        revision = F.col("revision")
        predicate = F.when(
            revision == manifest["revisions"][0],
            ~partition.isin([*map(int, manifest["replaced"])]),
        )
        for revision_id in manifest["revisions"][1:]:
            live_partitions = [
                int(value)
                for value, rev_id in manifest["replaced"].items()
                if rev_id == revision_id
            ]
            predicate = predicate.when(
                revision == revision_id, partition.isin(live_partitions)
            )
        if partitions is not None:
            shelf_ids = sorted({value // self.shelf_size for value in partitions})
            predicate &= partition.isin(list(partitions)) & F.col("shelf").isin(
                shelf_ids
            )

        schema = StructType.fromJson(manifest["schema"])
        reader = self.spark.read.schema(
            StructType([*schema]).add("revision", "string").add("shelf", "long")
        )
        df = reader.option("basePath", self.root).parquet(
            *map(self._folder, manifest["revisions"])
        )
        return df.filter(predicate).select(schema.names)

    def overwrite(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the whole table."""
        previous = self._latest()
        revisions = [self._write(self._gathered(df))]
        self._release(
            previous,
            revisions=revisions,
            replaced={},
            schema=df.schema.jsonValue(),
            batch_id=batch_id,
        )

    def replace(
        self, partitions: Iterable[int], df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Overwrite the given partitions with ``df``, dropping any of them for which it has no rows.

        ``df`` is written without repartitioning. It may add columns, which read as null in the other partitions.
        """
        previous = self._current()
        replaced = previous["replaced"] | dict.fromkeys(
            map(str, partitions), self._write(df)
        )
        # The first revision is the base: it holds every partition that has not been replaced since.
        revisions = [previous["revisions"][0], *sorted(set(replaced.values()))]
        schema = df.schema.jsonValue()
        self._release(
            previous,
            revisions=revisions,
            replaced=replaced,
            schema=schema,
            batch_id=batch_id,
        )

    def merge(
        self,
        changes: DataFrame,
        key_columns: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``changes``, applying ``merge_fn`` to their union with the rows that match on partition and key.

        Only affected partitions are rewritten. If the changed keys are small enough to broadcast, unmatched rows are
        copied without a shuffle. The manifest records ``batch_id``, so replaying a micro-batch is a no-op.
        """
        manifest = self._latest()
        if (
            batch_id is not None
            and manifest.get("batch_id") is not None
            and batch_id <= manifest["batch_id"]
        ):
            return
        if not manifest["number"]:
            self.overwrite(merge_fn(changes), batch_id)
            return
        with scratch_scope(self.spark):
            keys = materialize(changes.select(self.partition, *key_columns).distinct())
            affected_partitions = self.partitions_of(keys)
            target = self.read(affected_partitions)
            if affected_partitions or set(changes.columns) - set(target.columns):
                matched, unmatched = (
                    lookup_join(target, keys, keys.columns, how, null_safe=True)
                    for how in ("semi", "anti")
                )
                merged = self._gathered(
                    merge_fn(matched.unionByName(changes, allowMissingColumns=True))
                )
                self.replace(
                    affected_partitions,
                    merged.unionByName(unmatched, allowMissingColumns=True),
                    batch_id,
                )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in ``df`` in ascending order."""
        return sorted(df.agg(F.collect_set(self.partition)).first()[0])

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column so that a small partition lands in one file and a large one is split."""
        return df.hint("rebalance", self.partition)

    def _write(self, df: DataFrame) -> str:
        revision = _new_revision_id()
        output_df = df.withColumn(
            "shelf", F.floor(F.col(self.partition) / self.shelf_size)
        )
        output_df.sortWithinPartitions("shelf", self.partition).write.partitionBy(
            "shelf"
        ).parquet(self._folder(revision))
        return revision


def monthly_table(
    spark: SparkSession, root: str, small: bool = False
) -> PartitionedTable:
    """Return a table partitioned by ``year_month``. Set ``small`` to skip per-year directories if months have few rows."""
    return PartitionedTable(
        spark, root, "year_month", shelf_size=1_000_000 if small else 100
    )


def _new_revision_id() -> str:
    return f"r{uuid.uuid4().hex}"
