"""Session helpers: a sensible local session and the shared scratch area."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "contrail",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for these jobs.

    Adaptive execution stays on so that joins against the small carrier and
    airport lists turn into broadcast joins once their real size is known, and
    so that skewed shuffle partitions are split at run time.  Time is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Scratch output, stream checkpoints and lineage cuts all live below it so
    that every executor sees them.  The setting must be present; a job never
    invents a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder the session names.

    Only the session's own ``spark.checkpoint.dir`` is used; nothing is set
    when the context already has a checkpoint folder.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder below the shared folder, unique per call."""
    return f"{shared_dir(spark)}/contrail/{label}-{uuid.uuid4().hex[:12]}"


def stored_model(spark: SparkSession, model, label: str):
    """A fitted model as read back from the shared folder, without its training summary.

    The summary refers to the session, which cannot be sent to tasks once it has
    observed a metric, so a model that keeps it can fail to score.
    """
    path = fresh_dir(spark, label)
    model.write().save(path)
    return type(model).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def publish_single_file(spark: SparkSession, folder: str, target: str, replace: bool = False) -> None:
    """Move the one non-empty ``part-*`` file of ``folder`` to ``target``, then drop ``folder``.

    Meant for a staging folder the caller has just written itself; ``target``
    must not exist yet, unless ``replace`` allows a file to be replaced.
    """
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    staged = Path(folder)
    fs = staged.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    dest = Path(target)
    if replace and fs.exists(dest) and fs.getFileStatus(dest).isFile():
        fs.delete(dest, False)
    if fs.exists(dest):
        raise FileExistsError(f"output already exists: {target}")
    parts = [p for p in fs.globStatus(Path(folder.rstrip("/") + "/part-*")) if p.getLen() > 0]
    if len(parts) != 1:
        raise RuntimeError(f"expected one non-empty part file in {folder}, found {len(parts)}")
    if not fs.rename(parts[0].getPath(), dest):
        raise RuntimeError(f"could not move {parts[0].getPath()} to {target}")
    fs.delete(staged, True)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a few bytes of UTF-8 text to ``path`` from the driver, replacing it.

    For per-batch bookkeeping records, where a Spark job would cost more than
    the record is worth.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file from the driver; None when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Base names of the paths matching a glob ``pattern`` (empty when none)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath)
    return [] if found is None else [status.getPath().getName() for status in found]


def finished_batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the ``batch=N`` folders below ``folder`` that were written to the end."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/batch=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    names = [] if found is None else [status.getPath().getParent().getName() for status in found]
    return sorted(int(name.split("=", 1)[1]) for name in names)


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder; callers pass only paths they wrote themselves."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
