"""Retraining on labelled live messages, and changing the model in service only for a better one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigclass import session
from sigclass.functions.hashing import keyed_split
from sigclass.operators import messages as codec
from sigclass.operators import metrics, models, serving
from sigclass.plans import common, training
from sigclass.sources import tables

COMPARED = f"model string, n_train long, {metrics.REPORT_SCHEMA}, in_service boolean"


def live_beats(messages: DataFrame) -> DataFrame:
    """split, label, signal of every valid message with a label. Equal payloads share a
    split, so no copy of a training beat is in the test."""
    split = messages.withColumn("split", keyed_split(F.col("value")))
    return codec.decode(split, ("split",)).where("label IS NOT NULL").select("split", "label", "signal")


def retrain(service: str, known: DataFrame, live: DataFrame, kind: str = "logistic") -> DataFrame:
    """Fit a candidate on the train rows of ``known`` and ``live`` (both have split, label
    and signal), score the test rows of both with it and with the model in service, and put
    it into service if its AUC is greater.

    Folder ``service`` holds the model in service (see ``serving``), which was fitted on the
    train rows of ``known``. One row per model: model ('serving' or 'candidate'), n_train, the
    figures on the test rows and in_service."""
    spark = known.sparkSession
    root = session.run_folder(spark, "retrain")
    columns = ["split", "label", "signal"]
    known.select(*columns, F.lit(True).alias("known")).unionByName(live.select(*columns, F.lit(False).alias("known"))).write.parquet(root + "/beats")
    beats = spark.read.parquet(root + "/beats")
    train, test = beats.where("split = 'train'"), beats.where("split = 'test'").select("label", "signal")
    sizes = train.agg(F.count_if("known").alias("serving"), F.count("*").alias("candidate")).first()
    rivals = {"serving": models.load(serving.current(spark, service), spark), "candidate": models.fit(kind, train)}
    for name, model in rivals.items():
        models.score(model, test).write.parquet(f"{root}/scored/model={name}")
    scored = spark.read.parquet(root + "/scored")
    figures = {r.model: r.asDict() for r in metrics.evaluate(scored, ["model"]).collect()}
    empty = dict.fromkeys(metrics.COUNT_COLUMNS, 0) | dict.fromkeys((*metrics.RATE_COLUMNS, "roc_auc"))
    old, new = (figures.get(name, empty)["roc_auc"] for name in rivals)
    better = new is not None and (old is None or new > old)
    if better:
        serving.put_into_service(spark, rivals["candidate"], service)
    rows = [
        {"model": name, "n_train": sizes[name], "in_service": better == (name == "candidate")} | {c: figures.get(name, empty)[c] for c in empty}
        for name in rivals
    ]
    return spark.createDataFrame(rows, COMPARED)


def retrain_in_service(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """``retrain`` on the labelled beats and messages of a data folder. If no model serves in
    folder ``service`` yet, the saved logistic pipeline does first. If the training beats
    lack a class, nothing is changed and there are no rows."""
    beats = common.valid_split_beats(spark, data_dir)
    if beats.where("split = 'train'").select("label").distinct().count() < 2:
        return spark.createDataFrame([], COMPARED)
    if serving.current(spark, service) is None:
        serving.put_into_service(spark, training.saved_model(spark, data_dir, "logistic"), service)
    return retrain(service, beats, live_beats(tables.ecg_messages(spark, data_dir)))


def retrain_with_live_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved logistic pipeline against one fitted on labelled live messages as well: one
    row per model, and the better one left in service in a folder of this run."""
    return retrain_in_service(spark, data_dir, session.run_folder(spark, "service"))
