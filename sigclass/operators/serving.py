"""A folder that holds the model in service, and always a complete one.

Each model put into service gets a numbered folder of its own. It is written under
another name and renamed once it is complete; the greatest number serves. Earlier models
stay, so scoring jobs that loaded one are not disturbed and a bad one can be taken back.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from sigclass.operators import models


def _place(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    place, system = _place(spark, folder)
    names = [s.getPath().getName() for s in system.listStatus(place)] if system.exists(place) else []
    return sorted(int(name[6:]) for name in names if name.startswith("model-") and name[6:].isdigit())


def current(spark: SparkSession, folder: str) -> str | None:
    """The path of the model in service, None if there is none yet."""
    numbers = _numbers(spark, folder)
    return f"{folder.rstrip('/')}/model-{numbers[-1]}" if numbers else None


def put_into_service(spark: SparkSession, model: PipelineModel, folder: str) -> str:
    """Save ``model`` and let it serve from then on; returns its path. If the run dies
    before the end, the model before it still serves. One run at a time."""
    path = f"{folder.rstrip('/')}/model-{max(_numbers(spark, folder), default=0) + 1}"
    models.save(model, path + ".new", overwrite=True)
    (new, system), (final, _) = _place(spark, path + ".new"), _place(spark, path)
    if system.exists(final) or not system.rename(new, final):
        raise RuntimeError(f"{path} is already there: another run puts a model into service")
    return path
