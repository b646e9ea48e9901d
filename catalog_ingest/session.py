"""Session settings the jobs rely on, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# JSON objects with a repeated key keep the last value, as the payload
# format requires; Spark's JSON-to-variant parser rejects them otherwise.
DECODING_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def ensure_decoding_conf(spark: SparkSession) -> None:
    for key, value in DECODING_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system or object store).
    In local mode, where one machine is the whole cluster, a temporary
    folder is created and registered when the setting is absent.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that checkpoint or stage output"
        )
    root = tempfile.mkdtemp(prefix="catalog-ingest-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    path = f"{checkpoint_root(spark)}/work/{name}-{uuid.uuid4().hex[:12]}"
    named, files = _file_system(spark, path)
    files.mkdirs(named)
    return path


def _file_system(spark: SparkSession, path: str):
    """Hadoop path, fully named, and its file system."""
    plain = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = plain.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(plain), files


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder`` but for hidden ones; none if there is no such folder."""
    path, files = _file_system(spark, folder)
    names = [found.getPath().getName() for found in files.listStatus(path)] if files.exists(path) else []
    return [name for name in names if name[0] not in "._"]


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file, whole or not at all; fails if it is there already."""
    target, files = _file_system(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
    out = files.create(draft)
    out.write(text.encode("utf-8"))
    out.close()
    _rename(spark, draft, target)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished folder its final name; fails if that is taken."""
    _rename(spark, _file_system(spark, source)[0], _file_system(spark, target)[0])


def _rename(spark: SparkSession, source, target) -> None:
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    context.rename(source, target, no_options)
