"""Reading files: exact line numbers when a file is split into many blocks,
and class CSV folders that read back without loss."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from sigclass.sources import csvfiles, topics
from sigclass.sources.text import read_lines


def test_line_numbers_survive_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="sigclass-lines-")
    path = os.path.join(folder, "many.csv")
    # Made-up lines of varying length, some blank and some ending in \r.
    lines = [("" if i % 97 == 0 else f"{i}," + "x" * (i % 13)) + ("\r" if i % 31 == 0 else "") for i in range(1, 5001)]
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_lines(spark, path)
        assert df.select(F.col("file_path")).distinct().count() == 1
        got = {r.line_no: r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i + 1: line for i, line in enumerate(lines)}


def test_class_folders_read_back(spark):
    root = tempfile.mkdtemp(prefix="sigclass-csv-")
    rows = [([0.1, 1e-7, 2.5], 0), ([1.0, -0.0, 0.3333333333333333], 1), ([0.5, 0.25, 0.125], 1)]
    beats = spark.createDataFrame(rows, "signal array<double>, label long")
    folders = csvfiles.write_class_folders(beats, root, width=3)
    back = []
    for name, folder in folders.items():
        with_header = [f for f in os.listdir(folder) if f.endswith(".csv")]
        for f in with_header:
            with open(os.path.join(folder, f), encoding="utf-8") as fh:
                assert fh.readline().strip() == "t1,t2,t3,label"
        read = csvfiles.read_samples(spark, folder, width=3)
        back += [(name, [r.t1, r.t2, r.t3], r.label) for r in read.collect()]
    want = [("abnormal" if y == 1 else "normal", s, y) for s, y in rows]
    assert sorted(back, key=str) == sorted(want, key=str)


def test_typed_fields_are_strict(spark):
    lines = spark.createDataFrame(
        [("f", 1, "t1,t2,t3,label"), ("f", 2, "1d,0x1p3,Infinity,1.0"), ("f", 3, '"0.5,0.25",1,1'), ("f", 4, " 2 ,")],
        "file_name string, line_no long, line string",
    )
    rows = {r.line_no: (r.signal, r.label) for r in csvfiles.parse_typed(lines, width=3).collect()}
    assert rows == {2: ([None, None, float("inf")], 1), 3: ([None, None, 1.0], 1), 4: ([2.0, None, None], None)}


def test_a_second_publish_continues_the_offsets(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="sigclass-log-"), "log")
    messages = spark.createDataFrame([("t", "k", "a"), ("t", "k", "b")], "topic string, key string, value string").coalesce(1)
    topics.publish(messages, folder)
    topics.publish(messages, folder)
    log = topics.read_topics(spark, folder, stream=False).orderBy("offset").collect()
    assert [bytes(r.value) for r in log] == [b"a", b"b", b"a", b"b"]
    assert len({r.offset for r in log}) == 4
