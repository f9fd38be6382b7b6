"""Session helpers shared by every job."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "habitcast", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive query execution re-plans joins and partition counts from real shuffle sizes and
    splits skewed join partitions; the session zone is UTC because every stored time is an
    instant and every reported day, hour or slot is a UTC one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": UTC,
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Python workers fit one small model per key; one BLAS thread each avoids oversubscription
        "spark.executorEnv.OMP_NUM_THREADS": "1",
        "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
        "spark.executorEnv.MKL_NUM_THREADS": "1",
        # a packed series or a Gram row is kilobytes; smaller Arrow batches bound worker memory
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
        # streaming de-duplication keeps every seen row key: keep that state off the JVM heap
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Jobs report UTC days, hours and times; pin the session zone to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


@contextmanager
def batches_by_rows(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, limit the batches that go to Python workers by their number of rows alone.

    The limit in bytes is checked for every row and column, which takes longer than sending short
    rows of numbers. It stays where the number of rows has no limit.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > 0:
        spark.conf.set(key, str(2**31 - 1))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster's setting is used as is. Where it is unset, a local session gets a fresh folder
    under the system temporary directory; on a cluster, whose machines don't share one, it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # a per-application sub-folder; its parent outlives a restarted application
            root = current.rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        import tempfile

        root = tempfile.mkdtemp(prefix="habitcast-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: it needs a reliable checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        checkpoint_root(spark)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Used where a result is reused many times (model training) or where a non-deterministic
    column (random row keys) must not be recomputed differently after an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, for job state that must outlive a task."""
    return "/".join([checkpoint_root(spark).rstrip("/"), *parts])


def new_run_id() -> str:
    return uuid.uuid4().hex


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none where it does not exist."""
    fs, p = _fs_and_path(spark, path)
    return [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def join_path(root: str, name: str) -> str:
    return os.path.join(root, name) if "://" not in root else root.rstrip("/") + "/" + name


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


class Stage:
    """Intermediate tables written under the shared checkpoint folder during one job run.

    Writing a table and reading it back computes ``df`` once, cuts its lineage (iterations stay
    shallow) and keeps the data on shared storage, so a lost executor never forces earlier steps
    to rerun. Every folder is private to this run and removed by :meth:`drop` or :meth:`close`.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = scratch_path(spark, "habitcast-stage", f"{job}-{new_run_id()}")
        self._tables: list[tuple[DataFrame, str]] = []
        self._count = 0

    def put(self, df: DataFrame, label: str) -> DataFrame:
        self._count += 1
        path = f"{self.root}/{label}-{self._count}"
        df.write.mode("errorifexists").parquet(path)
        # with the schema given, no job has to read it from the files
        table = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append((table, path))
        return table

    def drop(self, table: DataFrame) -> None:
        """Remove the files behind a table that :meth:`put` returned, once nothing reads it any more."""
        for known, path in self._tables:
            if known is table:
                fs, p = _fs_and_path(self.spark, path)
                fs.delete(p, True)
        self._tables = [(known, path) for known, path in self._tables if known is not table]

    def close(self) -> None:
        fs, p = _fs_and_path(self.spark, self.root)
        if fs.exists(p):
            fs.delete(p, True)
        self._tables.clear()

    def __enter__(self) -> "Stage":
        return self

    def __exit__(self, *exc) -> None:
        self.close()


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Operators that run Python inside tasks (factor solves, per-key model fits) need the package
    on every executor. The package is zipped into the shared checkpoint folder and registered
    with ``addPyFile``; where the package is already installed on the executors this only adds
    a redundant copy to their path.
    """
    import io
    import pathlib
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = pathlib.Path(__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(pkg.rglob("*.py")):
            zf.write(path, str(path.relative_to(pkg.parent)))
    target = f"{checkpoint_root(spark).rstrip('/')}/habitcast-lib/{app}/habitcast.zip"
    fs, p = _fs_and_path(spark, target)
    out = fs.create(p, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
