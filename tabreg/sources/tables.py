"""Reading the claim tables and finding a shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabreg.roles import ColumnRoles

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_roles(spark: SparkSession, base_dir: str, table: str = "column_roles") -> ColumnRoles:
    return ColumnRoles.from_role_table(read_table(spark, base_dir, table))


def declared_schema(roles: ColumnRoles, columns: list[str], key_type: str = "bigint",
                    with_label: bool = True) -> T.StructType:
    """Declared schema of a claim table: the key, string categories, double continuous
    columns and a double target, in the given column order."""
    fields = []
    for c in columns:
        if c == roles.key:
            fields.append(T.StructField(c, T._parse_datatype_string(key_type), True))
        elif c == roles.label:
            if with_label:
                fields.append(T.StructField(c, T.DoubleType(), True))
        elif c in roles.categorical:
            fields.append(T.StructField(c, T.StringType(), True))
        else:
            fields.append(T.StructField(c, T.DoubleType(), True))
    return T.StructType(fields)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, sorted; none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, as named by ``spark.checkpoint.dir``.

    When the setting is absent on a local master (tests, a laptop), a fresh
    temporary folder is made and set; on a cluster the setting is required.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tabreg-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
