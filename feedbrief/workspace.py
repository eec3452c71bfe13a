"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedbrief.storage import StagingFolder

# Thread-local Spark property holding the folder of the innermost :func:`transient_tables` context.
_TRANSIENT_FOLDER_KEY = "feedbrief.transientFolder"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="feedbrief-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/feedbrief/{label}-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint and return the checkpointed DataFrame."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame that reads the copy.

    Unlike a checkpoint, the copy has accurate size statistics and supports column pruning. Iterative
    self-joins need this because size estimates propagate through checkpoints and multiply on each iteration.
    """
    spark = rows.sparkSession
    transient_folder = spark.sparkContext.getLocalProperty(_TRANSIENT_FOLDER_KEY)
    path = (
        f"{transient_folder}/{label}-{uuid.uuid4().hex}"
        if transient_folder
        else new_scratch_path(spark, label)
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def transient_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`materialize_as_table` creates in this context on exit. Write results first."""
    sc = spark.sparkContext
    folder = StagingFolder(spark, f"{get_shared_folder(spark)}/feedbrief")
    previous_folder = sc.getLocalProperty(_TRANSIENT_FOLDER_KEY)
    sc.setLocalProperty(_TRANSIENT_FOLDER_KEY, str(folder))
    try:
        yield
    finally:
        sc.setLocalProperty(_TRANSIENT_FOLDER_KEY, previous_folder)
        folder.discard()


class LoopState:
    """A table replaced on each iteration. Only the latest version is kept; :func:`transient_tables` leaves it intact."""

    def __init__(self, label: str):
        self._label = label
        self._folder: StagingFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and delete the previous version, invalidating any DataFrame that reads it."""
        spark = rows.sparkSession
        previous_folder = self._folder
        self._folder = StagingFolder(
            spark, f"{get_shared_folder(spark)}/feedbrief/{self._label}"
        )
        rows.write.parquet(str(self._folder))
        if previous_folder is not None:
            previous_folder.discard()
        return spark.read.schema(rows.schema).parquet(str(self._folder))
