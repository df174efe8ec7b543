"""Where jobs put the files they write.

Jobs that write (extracts, hourly weather files, scores, stream state) need a folder
every executor can reach.  The cluster names it in ``spark.checkpoint.dir``; we read it
from the session and only pick our own folder in a local session where none is set.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, as a path string."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        folder = tempfile.mkdtemp(prefix="roadcast-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application.

    Functions that run on workers import it there; executors need no installation.
    """
    sc = spark.sparkContext
    if "roadcast.zip" in {Path(str(p)).name for p in sc._python_includes}:
        return
    home = Path(__file__).parent
    target = Path(tempfile.mkdtemp(prefix="roadcast-package-")) / "roadcast"
    sc.addPyFile(shutil.make_archive(str(target), "zip", home.parent, home.name))


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the shared folder, for one job run."""
    return f"{shared_dir(spark)}/roadcast/{name}-{uuid.uuid4().hex}"


#: Copies that ``materialize`` wrote in this process and that still exist.
_staged: list[str] = []


def remove_staged_copies(spark: SparkSession) -> int:
    """Delete every copy that ``materialize`` wrote in this process; return their number.

    For long-lived sessions, once the results are saved: DataFrames that jobs returned read
    these copies and fail without them.  Files that jobs write as output stay.
    """
    removed = 0
    while _staged:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_staged.pop())
        removed += folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return removed


def materialize(df, name: str, partition_by: str | None = None):
    """Write ``df`` as a Parquet table below the shared folder and read it back.

    With ``partition_by``, readers of some values of that column read only their files.

    Cuts the lineage: later steps and retries after a lost executor read the written
    files instead of recomputing the whole plan.  Computes ``df`` once (a reliable
    checkpoint would compute it twice unless it were cached first).
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    _staged.append(path)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
