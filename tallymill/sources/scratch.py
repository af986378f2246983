"""Materialize intermediate tables on shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.location import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to its warehouse directory.

    On a cluster, the default warehouse is rejected because executors cannot access the driver's local disk.
    """
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = spark.conf.get(WAREHOUSE_SETTING)
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    if (
        not is_local
        and warehouse_dir.startswith("file:")
        and warehouse_dir.rstrip("/").endswith("/spark-warehouse")
    ):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return warehouse_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder inside the shared folder. It is deleted when the application exits."""
    return TemporaryFolder(spark, get_shared_folder(spark)).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating lineage and providing size statistics.

    Dictionary encoding is disabled so that long repeated values are stored each time and file size bounds data size.
    """
    return _written(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a scoped ``materialize`` function. Its tables are deleted on exit and must not be read afterwards."""
    folders: list[TemporaryFolder] = []

    def write(rows: DataFrame) -> DataFrame:
        folders.append(
            TemporaryFolder(rows.sparkSession, get_shared_folder(rows.sparkSession))
        )
        return _written(rows, folders[-1].path)

    try:
        yield write
    finally:
        for folder in folders:
            folder.remove()


class IterationCheckpoint:
    """A rolling checkpoint for iterative algorithms. At most two iterations are on disk at any time."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write the next checkpoint, then delete the previous one, which must not be read again."""
        folder = TemporaryFolder(
            rows.sparkSession, get_shared_folder(rows.sparkSession)
        )
        checkpoint_df = _written(rows, folder.path)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return checkpoint_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse and unpersist on exit. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _written(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows.parquet"
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
