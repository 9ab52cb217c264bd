"""Keyed tables kept as Parquet snapshots, plus small file-system helpers.

Parquet folders have no MERGE, so an upsert or append writes the whole new
table as the next snapshot folder ``v000001, v000002, ...`` beside the old
ones and is committed by a small ``_commit.json`` marker written last.  A
reader takes the newest committed snapshot, so a plan never overwrites a path
it is reading and a job that dies mid-write leaves the previous table intact.
The marker also records what the snapshot applied (e.g. the last feed batch),
which makes replays after a restart idempotent.

All file operations go through Hadoop's FileSystem API, so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_MARKER = "_commit.json"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _jvm_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def move_file(spark: SparkSession, source: str, target_dir: str) -> bool:
    """Move one file into ``target_dir`` (created if needed); False when the source is absent."""
    fs, src = _jvm_path(spark, source)
    if not fs.exists(src):
        return False
    _, dst_dir = _jvm_path(spark, target_dir)
    fs.mkdirs(dst_dir)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(src, jvm.org.apache.hadoop.fs.Path(dst_dir, src.getName())))


class TableStore:
    """Named tables under ``root``, each a series of committed Parquet snapshots.

    ``seed`` is an optional read-only folder holding ``<name>.parquet`` files:
    a table with no snapshot of its own starts from its seed file.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None,
                 schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None
        self.schemas = schemas or {}

    def _versions(self, name: str) -> list[str]:
        base = f"{self.root}/{name}"
        return [
            v for v in list_children(self.spark, base)
            if v.startswith("v") and path_exists(self.spark, f"{base}/{v}/{COMMIT_MARKER}")
        ]

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        if versions:
            return f"{self.root}/{name}/{versions[-1]}"
        if self.seed and path_exists(self.spark, f"{self.seed}/{name}.parquet"):
            return f"{self.seed}/{name}.parquet"
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
        reader = self.spark.read
        if name in self.schemas:
            reader = reader.schema(self.schemas[name])
        elif path.startswith(self.root + "/"):
            recorded = self.meta(name).get("schema")
            if recorded:
                reader = reader.schema(T.StructType.fromJson(json.loads(recorded)))
        return reader.parquet(path)

    def meta(self, name: str) -> dict:
        versions = self._versions(name)
        if not versions:
            return {}
        return json.loads(read_text(self.spark, f"{self.root}/{name}/{versions[-1]}/{COMMIT_MARKER}"))

    def commit(self, name: str, df: DataFrame, meta: dict | None = None,
               partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next snapshot of ``name`` and mark it committed."""
        versions = self._versions(name)
        number = int(versions[-1][1:]) + 1 if versions else 1
        path = f"{self.root}/{name}/v{number:06d}"
        df.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(path)
        marker = {**(meta or {}), "schema": df.schema.json()}
        write_text(self.spark, f"{path}/{COMMIT_MARKER}", json.dumps(marker, default=str))
        return path

    def append(self, name: str, df: DataFrame, meta: dict | None = None,
               partition_by: list[str] | None = None) -> str:
        """Add rows to a table.  A table still on its read-only seed is first copied."""
        path = self.current_path(name)
        if path is None or not path.startswith(self.root + "/"):
            base = self.read(name).unionByName(df) if path is not None else df
            return self.commit(name, base, meta, partition_by)
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        df.write.mode("append").partitionBy(*(partition_by or [])).parquet(path)
        return path

    def create_if_absent(self, name: str, schema: T.StructType, partition_by: list[str] | None = None) -> bool:
        """Create an empty table when it does not exist; True when created."""
        if self.exists(name):
            return False
        self.commit(name, self.spark.createDataFrame([], schema), {"created": True}, partition_by)
        return True


class PartitionedTable:
    """A Parquet table partitioned by one column and replaced partition by partition.

    A commit writes the partitions it replaces to a new folder and then one
    small manifest, which names the current folder of every partition and what
    the table has applied (for example the last batch id).  Readers take the
    newest manifest, so rows and marker change together or not at all, and the
    cost of a batch follows the batch, not the table.  There is one writer at a
    time.  Folders that the newest manifest no longer names stay on disk.
    """

    COMMIT = "commit_no"

    def __init__(self, spark: SparkSession, path: str, column: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.column = column
        self.schema = schema

    def version(self) -> int:
        """Number of the newest commit; 0 before the first."""
        names = list_children(self.spark, f"{self.path}/manifests")
        return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)

    def exists(self) -> bool:
        return self.version() > 0

    def _manifest(self) -> dict:
        version = self.version()
        if not version:
            return {"partitions": {}, "applied": {}}
        return json.loads(read_text(self.spark, f"{self.path}/manifests/{version:09d}.json"))

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """The table, or only the partitions that rows of ``like`` belong to.

        The driver looks at the distinct partition values of ``like``, so no
        other folder is opened, whatever joins follow.
        """
        partitions = self._manifest()["partitions"]
        if like is not None:
            values = [row[0] for row in like.select(self.column).distinct().collect()]
            names = {f"{self.column}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values}
            partitions = {name: number for name, number in partitions.items() if name in names}
        if not partitions:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/data/{self.COMMIT}={number}/{name}" for name, number in partitions.items()]
        reader = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*folders).select(*self.schema.fieldNames())

    def meta(self) -> dict:
        """What the newest commit says has been applied."""
        return self._manifest()["applied"]

    def commit(self, applied: dict, rows: DataFrame | None = None) -> None:
        """Replace exactly the partitions present in ``rows`` and record ``applied``, in one step.

        A rebalance by the partition column lets AQE write few files per
        partition while still splitting an oversized partition across tasks.
        """
        partitions = self._manifest()["partitions"]
        # A stopped run may have left a folder without a manifest, so both are counted.
        written = [int(n.split("=")[1]) for n in list_children(self.spark, f"{self.path}/data") if "=" in n]
        number = max([self.version(), *written]) + 1
        if rows is not None:
            folder = f"{self.path}/data/{self.COMMIT}={number}"
            rows.hint("rebalance", self.column).write.partitionBy(self.column).parquet(folder)
            partitions |= {n: number for n in list_children(self.spark, folder) if n.startswith(f"{self.column}=")}
        manifest = f"{self.path}/manifests/{number:09d}.json"
        write_text(self.spark, f"{manifest}.new", json.dumps({"partitions": partitions, "applied": applied}, default=str))
        fs, new = _jvm_path(self.spark, f"{manifest}.new")
        if not fs.rename(new, _jvm_path(self.spark, manifest)[1]):
            raise OSError(f"could not commit {manifest}")
