"""Reading input files by extension and writing result tables.

Delimited text is read with Spark's CSV reader; the encoding is chosen from
the bytes first (UTF-8 when every line is valid UTF-8, otherwise Latin-1,
which never fails), the way the upload audit chooses it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUPPORTED = {"csv": "csv", "txt": "csv", "tsv": "csv", "parquet": "parquet", "json": "json", "orc": "orc"}


def extension(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[-1].lower() if "." in name else ""


def choose_encoding(spark: SparkSession, path: str) -> str:
    """'UTF-8' when every file's bytes are valid UTF-8, else 'ISO-8859-1'.
    One distributed pass over the files as bytes."""
    raw = spark.read.format("binaryFile").load(path).select(
        F.count_if(~F.is_valid_utf8("content")).alias("n"))
    return "UTF-8" if raw.collect()[0].n == 0 else "ISO-8859-1"


def load_file(spark: SparkSession, path: str, schema: T.StructType | None = None,
              encoding: str | None = None) -> tuple[DataFrame, dict]:
    """Read a csv/txt/tsv, parquet, json or orc file by its extension; returns
    the DataFrame and metadata (columns, format, encoding). Unsupported
    extensions raise ``ValueError``."""
    ext = extension(path)
    fmt = SUPPORTED.get(ext)
    if fmt is None:
        raise ValueError(f"unsupported file format: .{ext}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    meta = {"format": fmt, "path": path}
    if fmt == "csv":
        enc = encoding or choose_encoding(spark, path)
        reader = (reader.option("header", True).option("encoding", enc)
                  .option("sep", "\t" if ext == "tsv" else ",").option("multiLine", False))
        if schema is None:
            reader = reader.option("inferSchema", True)
        df = reader.csv(path)
        meta["encoding"] = enc
    else:
        df = reader.format(fmt).load(path)
    meta["columns"] = df.columns
    return df, meta


def save_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` as parquet (default), csv with a header, or json; never
    overwrites an existing path."""
    w = df.write.mode("errorifexists")
    if fmt == "csv":
        w = w.option("header", True)
    w.format(fmt).save(path)
    return path


def output_stamp(path_col) -> "F.Column":
    """The yyyyMMdd_HHmmss stamp in an output file name, as a timestamp."""
    stamp = F.regexp_extract(path_col, r"_(\d{8}_\d{6})", 1)
    return F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit("yyyyMMdd_HHmmss"))
