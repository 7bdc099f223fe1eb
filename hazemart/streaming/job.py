"""Base class for change feed jobs, providing the output directory, checkpointing and exactly-once sinks."""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazemart.concurrency import run_concurrently
from hazemart.files import Location
from hazemart.scratch import materialize, scratch_scope
from hazemart.streaming.feed import SeenMessageStore, stream_file_paths, read_messages


class FeedJob(ABC):
    """A streaming job that stores its tables and checkpoint in one directory and resumes from there on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._ledger = SeenMessageStore(spark, f"{folder}/message_ids")

    @abstractmethod
    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of deduplicated messages. Must be idempotent, as the batch is replayed after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's stored output."""

    def start(
        self, input_dir: str, interval: str | None = None, files_per_batch: int = 1000
    ) -> StreamingQuery:
        """Start the query. It polls ``input_dir`` every ``interval``; without one, it stops once it has caught up."""
        writer = stream_file_paths(
            self.spark, input_dir, files_per_batch
        ).writeStream.foreachBatch(self._take_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_dir: str) -> None:
        """Process every message that has arrived since the last run, then stop."""
        query = self.start(input_dir)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def append(self, table_name: str, df: DataFrame, batch_id: int) -> None:
        """Atomically append a batch to a table, unless an earlier attempt already committed it."""
        batch_dir = Location(self.spark, f"{self.folder}/{table_name}/batch={batch_id}")
        if not batch_dir.exists():
            # Readers ignore directories whose names start with an underscore.
            staging_path = f"{self.folder}/{table_name}/_draft-{uuid.uuid4().hex}"
            df.write.parquet(staging_path)
            batch_dir.create_from(staging_path)

    def read_appended(self, table_name: str, **options) -> DataFrame:
        """Read all rows appended to a table, passing ``options`` to the Parquet reader."""
        if not Location(self.spark, f"{self.folder}/{table_name}/batch=0").exists():
            raise FileNotFoundError(
                f"Nothing has been stored in {self.folder}/{table_name}"
            )
        return self.spark.read.parquet(f"{self.folder}/{table_name}", **options).drop(
            "batch"
        )

    def _take_batch(self, files: DataFrame, batch_id: int) -> None:
        # Read the messages in the job's own session, where adaptive query execution has not been disabled.
        raw_messages = read_messages(
            self.spark, [file.path for file in files.collect()]
        )
        with scratch_scope(self.spark):
            messages = materialize(self._ledger.unseen(raw_messages, batch_id))
            run_concurrently(
                self.spark,
                lambda: self.apply(messages, batch_id),
                lambda: self._ledger.record(messages, batch_id),
            )
