"""Store intermediate results in the cluster's shared checkpoint directory.

Nothing is stored in executor memory or on executor disks, so jobs tolerate executor loss.
"""

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import TillbookError
from tillbook.operators.joins import fits_broadcast
from tillbook.sources.files import UniqueFolder, Location


def get_scratch_root(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`.

    Only a local session may go without the setting, and gets a folder that ends with the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise TillbookError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillbook-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _new_scratch_folder(spark: SparkSession, label: str) -> UniqueFolder:
    return UniqueFolder(Location(spark, get_scratch_root(spark)) / "tillbook", label)


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root for a single run's tables."""
    return _new_scratch_folder(spark, label).uri


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, typically an aggregate, so reusing it does not rescan its input."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


class Scratch:
    """A unique folder for a job's intermediate Parquet tables.

    As a context manager, it deletes the folder on exit. Do not use it as one if the job returns
    a lazy DataFrame that still reads these tables.
    """

    def __init__(self, spark: SparkSession):
        self._folder = _new_scratch_folder(spark, "scratch")

    def spill(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Persist `df` as Parquet. Unlike `materialize`, this allows column and partition pruning."""
        location = UniqueFolder(self._folder, "spill").uri
        df.write.parquet(location, partitionBy=partition_by)
        return df.sparkSession.read.schema(df.schema).parquet(location)

    def sized(self, df: DataFrame) -> DataFrame:
        """Spill `df` if needed to correct its size estimate, so joins broadcast it when it is small.

        Spark estimates a few keys filtered from a large table to be as large as that table.
        After a spill, it uses the actual file sizes.
        """
        return df if fits_broadcast(df) else self.spill(df)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._folder.remove()
