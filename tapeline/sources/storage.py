"""Storage helpers for any Hadoop-compatible file system.

Existing data is never overwritten. Only the intermediate tables created by ``materialize`` are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tapeline.settings import SettingError

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def entry_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's immediate children. Return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths as a single "{a,b}" string, since one JVM call per path is slow on a long-lived table.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return (
        [entry[:-1] for entry in listing.split(f"{paths[0].getParent()}/")[1:]]
        if len(paths)
        else []
    )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path inside the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise SettingError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapeline-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it. Fail if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame so it can be reused without recomputation.

    The data is written to a new directory on shared storage, so it survives executor loss. It is deleted when the
    enclosing ``temporary_tables`` block exits or, outside such a block, when the application ends.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    stored_df = write_table(rows, path, partition_by)
    fs, scratch_dir = _resolve_hadoop_path(rows.sparkSession, path)
    if cleanup := _cleanup.get():
        cleanup.callback(lambda: fs.delete(scratch_dir, True))
    else:
        fs.deleteOnExit(scratch_dir)
    return stored_df


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables materialized inside this block so long-running jobs do not exhaust storage."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize_result(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn``, then immediately delete the intermediate tables it materialized."""
    outer_context = copy_context()
    with temporary_tables():
        return outer_context.run(materialize, build_fn())


def write_once(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    check: Callable[[str], None] | None = None,
) -> None:
    """Write a Parquet directory atomically, skipping the write if it already exists.

    Data is staged in a hidden sibling directory, which is renamed to ``path`` once ``check`` passes.
    """
    spark = rows.sparkSession
    fs, target = _resolve_hadoop_path(spark, path)
    if fs.exists(target):
        return
    staging_path = f"{target.getParent().toString()}/_pending-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(staging_path)
    if check:
        check(staging_path)
    if fs.exists(target) or not fs.rename(
        _resolve_hadoop_path(spark, staging_path)[1], target
    ):
        raise OSError(f"could not publish {path}; is another job writing it?")


def write_derived(
    rows: DataFrame,
    path: str,
    input_df: DataFrame,
    partition_by: Sequence[str] = (),
    check: Callable[[str], None] | None = None,
) -> None:
    """Like ``write_once``, but also record a fingerprint of the ``input_df`` the table was derived from.

    An existing table is up to date if its fingerprint matches. Otherwise it is stale and ``SettingError`` is raised.
    """
    spark = rows.sparkSession
    count, checksum = input_df.agg(
        F.count("*"), F.sum(xxhash64(*input_df.columns).cast("decimal(28, 0)"))
    ).first()
    marker = f"_inputs-{count}-{int(checksum or 0) % 2**64:016x}"
    if exists(spark, path) and not exists(spark, f"{path}/{marker}"):
        raise SettingError(
            f"{path} was made from other rows than its input has now; write to a new folder"
        )

    def validate_and_write_marker(staging_path: str) -> None:
        if check:
            check(staging_path)
        make_folder(spark, f"{staging_path}/{marker}")

    write_once(rows, path, partition_by, validate_and_write_marker)


def add_partition_files(spark: SparkSession, written: str, table: str) -> None:
    """Move files one at a time from a newly written, partitioned directory into a table's matching partitions."""
    for partition in entry_names(spark, written):
        make_folder(spark, f"{table}/{partition}")
        for name in entry_names(spark, f"{written}/{partition}"):
            fs, target = _resolve_hadoop_path(spark, f"{table}/{partition}/{name}")
            if not fs.rename(
                _resolve_hadoop_path(spark, f"{written}/{partition}/{name}")[1], target
            ):
                raise OSError(f"could not add {name} to {table}/{partition}")
