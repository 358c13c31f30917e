"""Output and checkpoint locations shared by a set of jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillroll.session import new_scratch_path


@dataclass(frozen=True)
class Workspace:
    """Job settings. Each output has a directory under `output`, and each streaming job has one under `checkpoint`.

    With a trigger `interval` such as "10 seconds", streaming jobs keep running. Without one they process the available
    input and stop. `max_files` limits the micro-batch size of jobs that read another job's output.
    """

    spark: SparkSession
    output: str
    checkpoint: str | None = None
    interval: str | None = None
    max_files: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, interval: str | None = None) -> "Workspace":
        """Create a workspace in the cluster's shared directory, for a run with no prior state."""
        root = new_scratch_path(spark)
        return cls(spark, f"{root}/output", f"{root}/checkpoint", interval)

    def interval_seconds(self) -> float | None:
        if self.interval is None:
            return None
        return (
            self.spark.sql(f"SELECT INTERVAL {self.interval!r}")
            .first()[0]
            .total_seconds()
        )

    def output_path(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"

    def checkpoint_path(self, *segments: str) -> str:
        if self.checkpoint is None:
            raise ValueError("a streaming job needs a checkpoint location")
        return "/".join([self.checkpoint.rstrip("/"), *segments])
