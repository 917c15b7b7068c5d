"""Tab-separated files with a header: the exchange format for labels and forecasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachcast.session import checkpoint_root

def read_tsv(spark: SparkSession, path: str, schema: T.StructType, more: list[str] | None = None) -> DataFrame:
    """Read text columns by header name, cast to `schema`, and `more` columns as they are."""
    raw = spark.read.csv(path, sep="\t", header=True, inferSchema=False)
    missing = [name for name in schema.fieldNames() if name not in raw.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema], *(more or []))


def write_tsv(df: DataFrame, path: str, order_by: list[str], columns: list[str]) -> None:
    """Write `columns` in `order_by` order as the one file `path`, with a header.

    The rows are sorted in parallel and written as ordered part files, whose bytes
    are then joined in order. An earlier file is replaced. NaN and null become
    empty fields.
    """
    kinds = dict(df.dtypes)
    fields = [F.when(~F.isnan(c), F.col(c)).alias(c) if kinds[c] in ("double", "float") else F.col(c)
              for c in columns]
    parts = f"{checkpoint_root(df.sparkSession)}/tsv-parts-{uuid.uuid4().hex}"
    (df.orderBy(*order_by).select(*fields).write.option("sep", "\t").option("emptyValue", "").csv(parts))
    _join_files(df.sparkSession, parts, path, "\t".join(columns) + "\n")


def _join_files(spark: SparkSession, folder: str, path: str, header: str) -> None:
    """Copy `header` and the part files of `folder`, in name order, into one file."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop
    source, target = hadoop.fs.Path(folder), hadoop.fs.Path(path)
    files = source.getFileSystem(conf)
    names = sorted(x.getPath().toString() for x in files.listStatus(source) if x.getPath().getName().startswith("part-"))
    out = target.getFileSystem(conf).create(target, True)
    try:
        out.write(bytearray(header, "utf-8"))
        for name in names:
            part = files.open(hadoop.fs.Path(name))
            hadoop.io.IOUtils.copyBytes(part, out, conf, False)
            part.close()
    finally:
        out.close()
