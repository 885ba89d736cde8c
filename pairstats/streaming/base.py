"""Base class for streaming jobs with a landing directory, an output directory and a checkpoint."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pairstats.sources.batch_table import VERSIONS_KEPT, BatchTable
from pairstats.sources.folders import require_no_overlap
from pairstats.sources.text import to_named_lines
from pairstats.workspace import Scratch


class StreamJob(ABC):
    """Ingests files landing in ``input_path`` and incrementally updates tables in ``output_path``.

    After a restart, Spark replays an uncommitted micro-batch with the same batch ID and rows. A job
    computes each batch from the state of its tables *before* that ID, and table writes are
    idempotent per ID, so input is processed exactly once regardless of where the job stopped.
    """

    # Schema of the input Parquet files, or None for text input.
    input_schema: ClassVar[str | None] = None
    # Number of readable versions retained per table. Increase it if reads outlast a micro-batch.
    versions_kept = VERSIONS_KEPT

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        files_per_batch: int | None = None,
    ):
        require_no_overlap(spark, [input_path], output_path)
        self.spark = spark
        self.input_path = input_path
        self.output_path = output_path
        self.files_per_batch = files_per_batch

    def table(self, name: str, schema: str) -> BatchTable:
        """Open the named table under the job's output path."""
        return BatchTable(
            self.spark, f"{self.output_path}/{name}", schema, self.versions_kept
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the output of :meth:`prepare`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the published result. Create a new instance to see another process's commits."""

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the job with a Spark trigger, such as ``processingTime="1 minute"``."""
        # By default, Spark ignores files modified more than a week before the newest file.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.input_schema is None:
            stream_df = to_named_lines(reader.text(self.input_path))
        else:
            stream_df = reader.schema(self.input_schema).parquet(self.input_path)
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output_path}/checkpoint")
            .foreachBatch(self._apply_and_tidy)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available input files, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch():
            self.apply(batch_df, batch_id)
