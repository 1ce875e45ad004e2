"""Text files read as numbered lines.

``spark.read.text`` gives lines but not their numbers. Within one file split
the lines arrive in file order, so each line gets its rank inside its split;
a small table of line counts per split then gives every split its first line
number. No step ever needs a whole file in one task, so one huge file is read
as widely as many small ones. How files are split depends on the cluster's size at
that moment, so the files are scanned once and both steps read what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigclass import session


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of text files: file_path, line_no (1-based), line, plus any
    partition columns of the folder layout.

    Only ``\\n`` ends a line, so a carriage return stays at the end of its
    line for the caller to handle.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.option("lineSep", "\n").text(paths)
    extra = [c for c in raw.columns if c != "value"]
    located = raw.select(
        F.col("value").alias("line"),
        *extra,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    stored = session.run_folder(spark, "lines")
    located.write.parquet(stored)
    located = spark.read.schema(located.schema).parquet(stored)
    in_block = Window.partitionBy("file_path", "_block").orderBy("_seq")
    ranked = located.withColumn("_rank", F.row_number().over(in_block))

    blocks = located.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_path", "_block", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_first"))

    numbered = ranked.join(starts, on=["file_path", "_block"], how="inner")
    return numbered.select(
        "file_path",
        *extra,
        (F.col("_first") + F.col("_rank")).cast("bigint").alias("line_no"),
        "line",
    )
