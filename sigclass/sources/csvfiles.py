"""Class CSV files in the training format: a header line, then 187 amplitudes
and a label per line, comma-separated.

Typed reading splits numbered lines on commas and binds fields by position,
so each row keeps its file and line number. Writing produces headered CSV folders, one per class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigclass.config import LABEL, WIDTH, amplitude_names
from sigclass.functions import numbers, signals
from sigclass.operators import lines as csvlines
from sigclass.sources.text import read_lines

CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true", "mode": "PERMISSIVE"}


def declared_schema(width: int = WIDTH, label_type: T.DataType = T.DoubleType()) -> T.StructType:
    """t1..t<width> as double, then the label."""
    fields = [T.StructField(n, T.DoubleType(), True) for n in amplitude_names(width)]
    return T.StructType(fields + [T.StructField(LABEL, label_type, True)])


def read_samples(spark: SparkSession, paths: str | list[str], width: int = WIDTH) -> DataFrame:
    """Headered class CSV files as the training jobs read them: the declared
    schema, fields bound by position, bad fields NULL. Labels may be written as
    decimals (``1.000000000000000000e+00``) and are kept when they are 0 or 1."""
    rows = spark.read.schema(declared_schema(width)).options(header="true", **CSV_OPTIONS).csv(paths)
    return rows.withColumn(LABEL, F.when(F.col(LABEL).isin(0.0, 1.0), F.col(LABEL).cast("bigint")))


def parse_typed(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Typed rows from numbered CSV lines (file_name, line_no, line).

    Line 1 of each file is its header and is skipped; blank lines are skipped.
    Fields split on every comma; quotes mean nothing. Amplitudes are doubles
    ('NaN' and 'Infinity' included); an empty,
    non-numeric or missing field is NULL; fields past the label are ignored.
    The label is read as a number and kept only when it is 0 or 1.
    Returns file_name, line_no, signal, label.
    """
    split = csvlines.data_lines(lines).select("file_name", "line_no", F.split("line", ",", -1).alias("_f"))
    texts = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: numbers.trimmed(F.get("_f", i)))
    number = lambda t: F.when(numbers.field_code(t) != numbers.NOT_A_NUMBER, numbers.to_double(t))
    return split.select(
        "file_name",
        "line_no",
        F.transform(texts, number).alias("signal"),
        numbers.binary_label(F.get("_f", F.lit(width))).alias(LABEL),
    )


def read_typed(spark: SparkSession, paths: str | list[str], width: int = WIDTH) -> DataFrame:
    """Class CSV files read against the declared schema, one row per data line
    with its file name and line number."""
    return parse_typed(numbered_lines(spark, paths), width)


def numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Numbered lines with ``file_name``: the folder's ``file_name`` partition
    value when the layout has one, else the file's base name."""
    raw = read_lines(spark, paths)
    if "file_name" not in raw.columns:
        raw = raw.withColumn("file_name", F.regexp_extract(F.col("file_path"), r"([^/]+)$", 1))
    return raw.select("file_name", "line_no", "line")


def read_text_fields(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """CSV files as text fields named by each file's own header: file_name,
    line_no, fields (map of name to text exactly as written)."""
    return text_fields(numbered_lines(spark, paths))


def text_fields(lines: DataFrame) -> DataFrame:
    """Numbered CSV lines as maps from header name to field text."""
    named = csvlines.named_fields(lines)
    return named.select("file_name", "line_no", F.map_from_arrays("names", "values").alias("fields"))


def write_class_folders(beats: DataFrame, root: str, width: int = WIDTH) -> dict[str, str]:
    """Write valid labelled beats as two headered CSV folders, 'normal'
    (label 0) and 'abnormal' (label 1), replacing earlier output there.

    Amplitudes are written in the shortest text that reads back as the same
    double. Returns the folder of each class.
    """
    wide = beats.select(*signals.unpack("signal", width), F.col(LABEL).cast("bigint").alias(LABEL))
    out = {}
    for name, value in (("normal", 0), ("abnormal", 1)):
        path = f"{root.rstrip('/')}/{name}"
        wide.where(F.col(LABEL) == value).write.mode("overwrite").option("header", "true").csv(path)
        out[name] = path
    return out
