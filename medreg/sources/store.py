"""Versioned parquet store for the registry tables.

A table lives either as a plain parquet path ``<base>/<table>.parquet`` (an
imported store, read-only for us) or as versions ``<warehouse>/<table>/v<NNNNNNNN>/``
written by the load jobs. A version is visible once its ``_SUCCESS`` marker
exists, so a failed or half-written load is never read, and a plan never
overwrites the path it reads from. The newest committed version wins; the plain
path is used until a table gets its first version.

Tables that only ever grow, such as the load log, get their new rows in
``<warehouse>/<table>/appended/``. Readers see the current version and these rows.

Listing goes through the Hadoop FileSystem of the path, so the same code works
on a local disk, HDFS or an object store. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from medreg.schemas import STORED_SCHEMAS

WAREHOUSE_CONF = "spark.medreg.warehouse"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Bytes by name of a file, or of the files in a folder. Names are encoded as in
    ``_metadata.file_path``."""
    fs, hpath = hadoop_path(spark, path)
    return {st.getPath().toUri().toString().rsplit("/", 1)[-1]: st.getLen() for st in fs.listStatus(hpath) if st.isFile()}


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = hadoop_path(spark, path)
    fs.mkdirs(hpath)


def _shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the store needs a shared folder")
    return root.rstrip("/")


def shared_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under the shared one, for tables a job writes only for itself."""
    return f"{_shared_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, store_dir: str) -> str:
    """The same folder under the shared one for every call with this store."""
    return f"{_shared_root(spark)}/medreg-warehouse-{sha256(store_dir.rstrip('/').encode()).hexdigest()[:16]}"


class Store:
    """The stored registry tables.

    ``base``: folder of plain ``<table>.parquet`` tables (may be read-only).
    ``warehouse``: folder where new table versions are written. Defaults to the
    session setting ``spark.medreg.warehouse``, else to ``base`` itself.
    """

    def __init__(self, spark: SparkSession, base: str | None = None,
                 warehouse: str | None = None):
        self.spark = spark
        self.base = base.rstrip("/") if base else None
        warehouse = warehouse or spark.conf.get(WAREHOUSE_CONF, None) or self.base
        if warehouse is None:
            raise ValueError("a store needs a base folder or a warehouse")
        self.warehouse = warehouse.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, base: str) -> "Store":
        """The tables of ``base`` with writes going to a fresh shared folder, so
        ``base`` itself is never modified."""
        return cls(spark, base, shared_scratch_dir(spark, "medreg-store"))

    # ------------------------------------------------------------------ reading
    def _versions(self, table: str) -> list[int]:
        out = []
        for name in list_children(self.spark, f"{self.warehouse}/{table}"):
            if name.startswith("v") and name[1:].isdigit():
                out.append(int(name[1:]))
        return sorted(out)

    def _committed(self, table: str) -> list[int]:
        """Versions whose ``_SUCCESS`` marker exists, found with one glob."""
        fs, hpath = hadoop_path(self.spark, f"{self.warehouse}/{table}/v*/_SUCCESS")
        found = fs.globStatus(hpath) or []
        out = []
        for st in found:
            name = st.getPath().getParent().getName()
            if name.startswith("v") and name[1:].isdigit():
                out.append(int(name[1:]))
        return sorted(out)

    def _version_path(self, table: str, v: int) -> str:
        return f"{self.warehouse}/{table}/v{v:08d}"

    def current_path(self, table: str) -> str | None:
        committed = self._committed(table)
        if committed:
            return self._version_path(table, committed[-1])
        if self.base:
            plain = f"{self.base}/{table}.parquet"
            if path_exists(self.spark, plain):
                return plain
        return None

    def edition(self, table: str) -> str:
        """A name that changes whenever the table does: its version and when that was written,
        since an imported table may be replaced in place."""
        path = self.current_path(table)
        if path is None:
            return "none"
        fs, hpath = hadoop_path(self.spark, path)
        return f"{hpath.getName().removesuffix('.parquet')}_{fs.getFileStatus(hpath).getModificationTime()}"

    def appended_path(self, table: str) -> str:
        return f"{self.warehouse}/{table}/appended"

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    def table(self, table: str) -> DataFrame:
        """The current version of a table; an empty frame with the fixed schema
        when the table does not exist yet."""
        schema = STORED_SCHEMAS.get(table)
        path = self.current_path(table)
        paths = [p for p in (path, self.appended_path(table)) if p and path_exists(self.spark, p)]
        if not paths:
            if schema is None:
                raise FileNotFoundError(table)
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def read_path(self, table: str, path: str | None) -> DataFrame:
        """A given version of a table (an empty frame for ``None``)."""
        schema = STORED_SCHEMAS.get(table)
        if path is None:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def raw(self, name: str) -> DataFrame:
        """A plain parquet table of the base folder, such as landed feed lines."""
        if self.base is None:
            raise FileNotFoundError(name)
        return self.spark.read.parquet(f"{self.base}/{name}.parquet")

    def has_raw(self, name: str) -> bool:
        return self.base is not None and path_exists(self.spark, f"{self.base}/{name}.parquet")

    # ------------------------------------------------------------------ writing
    def remove_own(self, path: str) -> None:
        """Delete a working folder that this job created inside the warehouse."""
        if not path.startswith(f"{self.warehouse}/_staging/"):
            raise ValueError(f"not a staging folder of this store: {path}")
        fs, hpath = hadoop_path(self.spark, path)
        fs.delete(hpath, True)

    def append(self, table: str, df: DataFrame) -> None:
        """Add a few rows to a growing table without rewriting it."""
        df.coalesce(1).write.mode("append").parquet(self.appended_path(table))

    def write(self, table: str, df: DataFrame, **options: str | int) -> str:
        """Write ``df`` as the next version of ``table``; it becomes current only
        when the write commits. ``options`` go to the Parquet writer. Returns the version path."""
        versions = self._versions(table)
        path = self._version_path(table, (versions[-1] + 1) if versions else 1)
        df.write.mode("errorifexists").options(**options).parquet(path)
        return path
