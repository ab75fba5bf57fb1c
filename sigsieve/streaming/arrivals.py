"""The Parquet file source, trigger and checkpoint setup shared by all streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sigsieve.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Arrivals:
    """A streaming source for Parquet files arriving in `folder`.

    With a trigger `interval` such as "1 minute", the job runs indefinitely. Without one, it processes the available
    files and stops, which suits scheduled runs. In both modes, restarting with the same output directory resumes it.
    """

    folder: str
    interval: str | None = None
    files_per_batch: int = 1000

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark ignores files more than a week older than the newest file.
        return reader.option("maxFileAge", "36500d").parquet(self.folder)

    def start(
        self, writer: DataStreamWriter, output_dir: str, job_name: str
    ) -> StreamingQuery:
        """Start the query. The checkpoint is stored with the output because neither is usable without the other."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{output_dir}/checkpoints/{job_name}")
            .trigger(**trigger)
            .start()
        )
