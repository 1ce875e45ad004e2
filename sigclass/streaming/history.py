"""A history by day behind an append-only stream sink.

A stream adds small files with every batch, so its sink gets slow to read. ``compact``
moves what is new into a history kept by day: the days it touches are written again
into folders of their own, and one small file, the newest in ``versions``, then says
which folders and sink files count. It appears at once, so readers see the old history
or the new one; a run that fails before leaves the old one in place, and the next run
does its work again. Folders that no version names any more stay until someone removes them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigclass.streaming.sinks import run_to_end

#: Rows of a file, about.
ROWS_PER_FILE = 1_000_000


def _folder(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, history: str) -> dict:
    """The newest version: its number, the stream batch it ends with, the folder of every day
    and the folders that list the sink files it holds."""
    place, system = _folder(spark, f"{history}/versions")
    names = [s.getPath().getName() for s in system.listStatus(place)] if system.exists(place) else []
    names = [name for name in names if name.endswith(".json")]
    if not names:
        return {"number": 0, "batch": -1, "days": {}, "files": []}
    return json.loads("".join(r.value for r in spark.read.text(f"{history}/versions/{max(names)}", wholetext=True).collect()))


def _publish(spark: SparkSession, history: str, version: dict) -> None:
    name = f"{history}/versions/{version['number']:010d}"
    own, system = _folder(spark, name + ".new")
    out = system.create(own, True)
    out.write(bytearray(json.dumps(version).encode()))
    out.close()
    if not system.rename(own, _folder(spark, name + ".json")[0]):
        raise RuntimeError(f"version {version['number']} of {history} is already there: another run compacts this history")


def _merge(batch: DataFrame, batch_id: int, history: str, day: str) -> None:
    spark = batch.sparkSession
    version = current_version(spark, history)
    if batch_id <= version["batch"]:  # the run before ended between publishing and its checkpoint
        return
    root = f"{history}/data/{version['number'] + 1:010d}-{batch_id}"
    batch.select("_file").distinct().write.mode("overwrite").parquet(root + "/files")
    added = batch.drop("_file")
    days = {str(r[0]) for r in added.select(day).distinct().collect()}
    before = [version["days"][d] for d in days if d in version["days"]]
    rows = added.unionByName(spark.read.schema(added.schema).parquet(*before)) if before else added
    counts = rows.groupBy(F.col(day).alias("_day")).agg(F.ceil(F.count("*") / ROWS_PER_FILE).cast("int").alias("_parts"))
    rows = rows.join(F.broadcast(counts), F.col(day).eqNullSafe(F.col("_day")))
    part = F.pmod(F.xxhash64(*added.columns), F.col("_parts"))
    dealt = rows.withColumn("_part", part).repartition(day, "_part").select(*added.columns, F.coalesce(F.col(day).cast("string"), F.lit("None")).alias("_folder"))
    dealt.write.mode("overwrite").partitionBy("_folder").parquet(root + "/days")
    _publish(spark, history, {
        "number": version["number"] + 1, "batch": batch_id, "files": [*version["files"], root + "/files"],
        "days": version["days"] | {d: f"{root}/days/_folder={d}" for d in days},
    })


def compact(spark: SparkSession, sink: str, history: str, day: str = "day") -> None:
    """Add to the history what the sink gained since the run before. Column ``day`` of the
    sink says where a row belongs, so late rows join their own day. One run at a time."""
    schema = spark.read.parquet(sink).schema
    new = spark.readStream.schema(schema).parquet(sink).select("*", F.col("_metadata.file_path").alias("_file"))
    query = new.writeStream.foreachBatch(lambda batch, batch_id: _merge(batch, batch_id, history, day))
    run_to_end(query.option("checkpointLocation", f"{history}/checkpoint").trigger(availableNow=True).start())


def read_history(spark: SparkSession, history: str, sink: str) -> DataFrame:
    """All rows of the sink, each once: those in the history from there, newer ones from
    the sink itself."""
    version = current_version(spark, history)
    rows = spark.read.parquet(sink)
    if not version["days"]:
        return rows
    held = spark.read.parquet(*version["files"])
    newer = rows.select("*", F.col("_metadata.file_path").alias("_path")).join(held, F.col("_path") == F.col("_file"), "left_anti").drop("_path")
    return spark.read.schema(rows.schema).parquet(*version["days"].values()).unionByName(newer)
