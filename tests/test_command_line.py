"""Training from class CSV files and scoring a message log by command."""

from __future__ import annotations

import tempfile

from sigclass.__main__ import main
from sigclass.plans import common
from sigclass.sources import csvfiles, tables


def test_train_on_files_then_score_a_log(spark, sf0001):
    root = tempfile.mkdtemp(prefix="sigclass-command-")
    folders = csvfiles.write_class_folders(common.valid_split_beats(spark, sf0001), root)
    assert main(["train", root + "/model", *folders.values()]) == 0
    log = tables.table_path(sf0001, "ecg_messages")
    for _ in range(2):  # the second run finds nothing new
        assert main(["score", root + "/model", log, root + "/scored", "--checkpoint", root + "/checkpoint"]) == 0
    scored = spark.read.parquet(root + "/scored")
    assert scored.count() == spark.read.parquet(log).count()
    assert scored.where("status = 'scored' AND score BETWEEN 0 AND 1").count() > 0
