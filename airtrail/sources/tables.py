"""Reading and storing whole tables as Parquet."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtrail.session import new_work_dir


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def with_zoned_timestamps(df: DataFrame) -> DataFrame:
    """Read zone-less timestamps as UTC instants.

    Parquet files written without a zone come back as ``TIMESTAMP_NTZ``; the
    operators compare them with parsed ISO times, so they are cast to
    ``TIMESTAMP`` under the UTC session.
    """
    cols = [
        F.col(f.name).cast("timestamp").alias(f.name)
        if isinstance(f.dataType, T.TimestampNTZType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A whole stored table, e.g. ``read_table(spark, root, 'bronze_rows')``."""
    return with_zoned_timestamps(spark.read.parquet(table_path(root, name)))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared work folder and read back.

    Cuts the lineage of results that several later steps read, and survives
    the loss of an executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_table(df: DataFrame, name: str, path: str, comment: str) -> DataFrame:
    """Replace the catalog table ``name`` with ``df``, stored in a new folder under ``path``.

    The table points at its old rows until the new ones are written whole, so a
    failed write leaves it readable, and who reads it meanwhile still finds its
    files. Only where the columns change is the catalog's entry made anew. The
    table carries ``comment`` as its one-line description. Returns the stored rows.
    """
    spark = df.sparkSession
    location = os.path.join(path, uuid.uuid4().hex)
    df.write.parquet(location)
    columns = spark.read.parquet(location).schema
    comment, place = (text.replace("\\", "\\\\").replace("'", "\\'") for text in (comment, location))
    known = spark.catalog.tableExists(name)
    if known and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is no table with a location of its own")
    if known and spark.table(name).schema.simpleString() == columns.simpleString():
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # the files of such a table stay
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{place}'")
    spark.sql(f"COMMENT ON TABLE {name} IS '{comment}'")
    return spark.table(name)


def publish_text_files(df: DataFrame, path_col: str, value_col: str, root: str, order_by: list[str], keep_published: bool = False) -> None:
    """Write one text file per distinct relative path in ``path_col`` under ``root``.

    Lines of a file are the ``value_col`` texts ordered by ``order_by``. Each
    file's rows are brought to one task, written to a hidden staging folder,
    and the finished file is then renamed into place, so readers of ``root``
    see a file whole or not at all. A path that already exists is never
    overwritten: it raises an error, or is left as it is with ``keep_published``,
    so that a job that was cut off can be run again.
    """
    spark = df.sparkSession
    staging = os.path.join(root, f"_staging-{uuid.uuid4().hex}")
    (
        df.select(F.col(path_col).alias("_file"), F.col(value_col).alias("value"), *[F.col(c) for c in order_by])
        .repartition("_file")
        .sortWithinPartitions("_file", *order_by)
        .select("_file", "value")
        .write.partitionBy("_file")
        .text(staging)
    )
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = Path(staging)
    fs = base.getFileSystem(conf)
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("_file="):
            continue
        relative = jvm.java.net.URLDecoder.decode(name[len("_file=") :], "UTF-8")
        parts = [p for p in fs.listStatus(status.getPath()) if p.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one staged part for {relative}, found {len(parts)}")
        target = Path(os.path.join(root, relative))
        if fs.exists(target):
            if keep_published:
                continue
            raise FileExistsError(f"already published: {target}")
        incoming = Path(os.path.join(root, f"_incoming-{uuid.uuid4().hex}"))
        fs.mkdirs(incoming)
        fs.rename(parts[0].getPath(), Path(incoming, target.getName()))
        if fs.exists(target.getParent()):
            fs.rename(Path(incoming, target.getName()), target)
            fs.delete(incoming, True)
        else:
            fs.mkdirs(target.getParent().getParent())
            fs.rename(incoming, target.getParent())
    fs.delete(base, True)
