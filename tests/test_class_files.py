"""Training from class CSV files with labels written as decimals."""

from __future__ import annotations

import hashlib

from sigclass.config import amplitude_names
from sigclass.operators import models
from sigclass.plans import common, training


def write(path, rows) -> None:
    lines = [",".join([*amplitude_names(), "label"])] + rows
    path.write_text("\r\n".join(lines) + "\r\n")


def test_decimal_labels_rejects_and_splits(spark, sf0001, tmp_path):
    beats = common.valid_split_beats(spark, sf0001).select("signal", "label").limit(400).collect()
    lines = [",".join(f"{x:.18e}" for x in [*r.signal, r.label]) for r in beats]
    write(tmp_path / "normal.csv", [x for x, r in zip(lines, beats) if r.label == 0] + ["1,2", "abc" + lines[0][20:]])
    write(tmp_path / "abnormal.csv", [x for x, r in zip(lines, beats) if r.label == 1] + [lines[0]] * 5)
    files = [str(tmp_path / name) for name in ("normal.csv", "abnormal.csv")]
    report = training.train_from_files(spark, files, str(tmp_path / "model"), quarantine=str(tmp_path / "rejected")).collect()
    expected = {"train": 0, "test": 0}
    for line in lines + [lines[0]] * 5:
        expected["train" if int(hashlib.md5(f"42:{line}".encode()).hexdigest()[:8], 16) < 3221225472 else "test"] += 1
    assert {r.split: r.n for r in report} == expected
    assert all(r.model_path == str(tmp_path / "model") and r.roc_auc is not None for r in report)
    rejected = spark.read.parquet(str(tmp_path / "rejected")).collect()
    assert sorted((r.file_name, r.reason) for r in rejected) == [("normal.csv", "field_count"), ("normal.csv", "not_a_number")]

    write(tmp_path / "one_class.csv", [x for x, r in zip(lines, beats) if r.label == 1])
    assert training.train_from_files(spark, str(tmp_path / "one_class.csv"), str(tmp_path / "none")).collect() == []
    assert not models.exists(spark, str(tmp_path / "none"))
