"""Storage locations for intermediate data and default job output."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pricewright.session import SHUFFLE_CLEANUP_KEY, is_local
from pricewright.sources import files

_SETTING_LOCK = threading.Lock()
# Per session, the number of active contexts that rely on temporarily enabled shuffle cleanup.
_shuffle_cleanup_ref_counts: Counter[SparkSession] = Counter()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, which every executor reaches and outlives.

    Only a local session may leave it unset. It then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _get_temporary_folder()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


class Scratch:
    """A unique subfolder of the shared folder, where intermediate tables survive executor loss.

    As a context manager, it deletes the subfolder on exit, so its tables must not be read after
    the `with` block ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        files.remove_own_folder(self._spark, self.folder)

    def new_path(self) -> str:
        return f"{self.folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet, clean up its shuffle files, and read it back."""
        path = self.new_path()
        with _shuffle_cleanup_enabled(self._spark):
            rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table that lazy results can read until process exit."""
    scratch = Scratch(rows.sparkSession)
    files.remove_own_folder_at_exit(rows.sparkSession, scratch.folder)
    return scratch.store(rows)


def collect_to_local_df(rows: DataFrame) -> DataFrame:
    """Collect a DataFrame into a local relation. Use only for a few rows per partition at most."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions in a block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable `SHUFFLE_CLEANUP_KEY` until the last active context exits.

    Sessions that already have it enabled, such as those from `build_session`, are left unchanged.
    """
    with _SETTING_LOCK:
        needs_override = (
            spark in _shuffle_cleanup_ref_counts
            or spark.conf.get(SHUFFLE_CLEANUP_KEY) != "true"
        )
        if needs_override:
            _shuffle_cleanup_ref_counts[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _SETTING_LOCK:
            if needs_override and _shuffle_cleanup_ref_counts[spark] > 1:
                _shuffle_cleanup_ref_counts[spark] -= 1
            elif needs_override:
                del _shuffle_cleanup_ref_counts[spark]
                spark.conf.set(SHUFFLE_CLEANUP_KEY, "false")


def _get_temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="pricewright-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
