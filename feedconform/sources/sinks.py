"""Writing results: JSON Lines folders, one named JSON Lines file, work folders.

File operations go through Hadoop's ``FileSystem`` of the target path, so the
same code works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Writer options: omit NULL fields from each object and write no _SUCCESS file.
JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh local folder. On a cluster
    the setting is required, as executors don't see each other's disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="feedconform-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/feedconform/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_json_lines(df: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write JSON Lines part files into ``folder``, replacing its content.

    NULL fields are left out of each object; an all-NULL row is ``{}``. Text is
    escaped, so quotes, backslashes, newlines and non-ASCII text survive.
    """
    df.write.mode(mode).options(**JSON_OPTIONS).json(folder)


def export_single_file(df: DataFrame, target: str) -> str:
    """Deliver ``df`` as exactly one JSON Lines file at ``target``.

    One task writes the rows into a hidden staging folder of this run beside the
    target, so on the same file system; only once that file is complete does it
    replace the previous target by a rename, and readers never see a partial file.
    The staging folder is removed. An empty result gives an empty file. A run stopped
    before publishing leaves the target as it was.

    The upstream plan (scans, validation, join) keeps its parallelism, and so does
    turning rows into JSON: the one writing task only receives finished lines.
    """
    spark = df.sparkSession
    folder, _, name = target.rpartition("/")
    staging = f"{folder or '.'}/.{name}-{uuid.uuid4().hex[:12]}"
    lines = df.select(F.to_json(F.struct(*[df[f"`{c}`"] for c in df.columns]), {"ignoreNullFields": "true"}).alias("value"))
    lines.repartition(1).write.mode("overwrite").options(**JSON_OPTIONS).text(staging)
    publish_single_file(spark, staging, target)
    return target


def publish_single_file(spark: SparkSession, staging: str, target: str) -> None:
    """Move the one part file of ``staging`` to ``target``, then remove ``staging``."""
    jvm = spark.sparkContext._jvm
    fs, jstaging = _fs(spark, staging)
    parts = [st.getPath() for st in fs.listStatus(jstaging)
             if st.isFile() and st.getPath().getName().startswith("part-")]
    if len(parts) > 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    if not parts:
        empty = jvm.org.apache.hadoop.fs.Path(jstaging, "part-empty.json")
        fs.create(empty, True).close()
        parts = [empty]
    tfs, jtarget = _fs(spark, target)
    if jtarget.getParent() is not None:
        tfs.mkdirs(jtarget.getParent())
    checksummed = jvm.org.apache.hadoop.fs.ChecksumFileSystem._java_lang_class.isInstance(tfs)
    if checksummed:
        # A local disk: move the data file alone (a POSIX rename replaces the
        # target atomically) so no checksum file lands beside the target.
        raw = tfs.getRawFileSystem()
        if not raw.rename(parts[0], jtarget):
            raise RuntimeError(f"could not publish {target}")
    else:
        # One rename that replaces an existing target atomically.
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(tfs.getUri(), conf)
        overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        fc.rename(fs.makeQualified(parts[0]), tfs.makeQualified(jtarget), overwrite)
    fs.delete(jstaging, True)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete ``folder``, which the caller made itself in this run (a
    ``work_dir``); never call it on a path from an argument or the data."""
    fs, jpath = _fs(spark, folder)
    fs.delete(jpath, True)


def modified_at(spark: SparkSession, path: str) -> int:
    """When the file or folder was last changed, in milliseconds."""
    fs, jpath = _fs(spark, path)
    return fs.getFileStatus(jpath).getModificationTime()
