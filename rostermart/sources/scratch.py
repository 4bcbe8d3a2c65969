"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rostermart.sources.folders import Folder, OwnedFolder


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rostermart-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Return a new, uniquely named scratch folder under the shared checkpoint directory."""
    return OwnedFolder(Folder(spark, get_checkpoint_root(spark)), f"{purpose}-")


def materialize(rows: DataFrame, purpose: str = "rows") -> DataFrame:
    """Write `rows` to Parquet and read them back to truncate lineage and get accurate size statistics."""
    return _written(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str = "rows") -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block and delete the files on exit."""
    folder = create_scratch_folder(rows.sparkSession, purpose)
    try:
        yield _written(rows, folder)
    finally:
        folder.remove()


class IterationCheckpoint:
    """A rolling checkpoint for iterative jobs. Each checkpoint is deleted once the next is written."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._folder: OwnedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as the next checkpoint. They may be derived from the current one."""
        folder = create_scratch_folder(rows.sparkSession, self._purpose)
        checkpointed_df = _written(rows, folder)
        self.close()
        self._folder = folder
        return checkpointed_df

    def close(self) -> None:
        """Delete the current checkpoint. Its DataFrame must not be read afterwards."""
        if self._folder:
            self._folder.remove()


def _written(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
