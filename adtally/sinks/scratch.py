"""Scratch space in the checkpoint folder shared by all executors."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from adtally.session import is_local
from adtally.sinks import files


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="adtally-"))
    return context.getCheckpointDir()


class Workspace:
    """Unique scratch paths and table names for a job that has none configured."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._token = uuid.uuid4().hex[:12]
        self.root = f"{get_checkpoint_folder(spark)}/{prefix}-{self._token}"

    def path(self, name: str) -> str:
        """Return the path of a folder inside the workspace."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        """Return a catalog table name unique to this workspace."""
        return f"{name}_{self._token}"

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` as Parquet and return a DataFrame that reads them back."""
        rows.write.parquet(self.path(name))
        return self._spark.read.schema(rows.schema).parquet(self.path(name))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared storage until the application exits.

    The copy survives executor loss, truncates the lineage, and gives the optimizer accurate size
    statistics.
    """
    workspace = Workspace(rows.sparkSession, "scratch")
    files.make_temporary_folder(rows.sparkSession, workspace.root)
    return workspace.save(rows, "rows")
