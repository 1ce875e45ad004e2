"""Decoding and encoding of message payloads, and CSV lines keyed by their
header. Payloads and lines below are made up for the tests."""

from __future__ import annotations

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sigclass.operators import lines as csvlines
from sigclass.operators import messages as codec

AWKWARD = [
    ('{"t1":"0.5","t2":"1e-1","label":"1"}', "valid", 1),
    ('{"t1":0.5,"t2":0.1,"label":1,"extra":2}', "valid", 1),
    ('{"t1":"0.5","t2":"0.1","label":"1.000000000000000000e+00"}', "valid", 1),
    ('{"t1":"0.5","t2":"0.1"}', "valid", None),
    ('{"t1":"0.5","t2":"0.1","label":"0.5"}', "valid", None),
    ('{"t1":" 0.5 ","t2":".1","label":"0"}', "valid", 0),
    ('{"t1":"0.5","label":"0"}', "missing_feature", None),
    ('{"t1":"0.5","T2":"0.1","label":"0"}', "missing_feature", None),
    ('{"t1":"0.5","t2":null}', "missing_feature", None),
    ('{"t1":"0.5","t2":""}', "not_a_number", None),
    ('{"t1":"0.5","t2":"abc"}', "not_a_number", None),
    ('{"t1":"0.5","t2":"1d"}', "not_a_number", None),
    ('{"t1":"0.5","t2":"NaN"}', "not_finite", None),
    ('{"t1":"0.5","t2":"Infinity"}', "not_finite", None),
    ('{"t1":"-inf","t2":"0.1"}', "not_finite", None),
    ('{"t1":"abc","t2":"NaN"}', "not_a_number", None),
    ("nope", "malformed", None),
    ("5", "malformed", None),
    ('{"t1": "0.5", "t2', "malformed", None),
    (None, "malformed", None),
    ('{"t1":"0.5","t2":"0.1"}] junk', "malformed", None),
    ('{"t1":"0.5","t2":"0.1"},{"label":"end-of-beat-payload"}] junk', "malformed", None),
    ('{"t1":"0.5","t2":"0.1"}],[{}', "malformed", None),
    ('{"t1":"0.5","t2":"0.1"} {}', "malformed", None),
    ('{"t1":"0.5","t2":"0.1"},', "malformed", None),
    ("", "malformed", None),
    ("null", "malformed", None),
    (' {"t1":"0.5","t2":"0.1"}\n', "valid", None),
]


def test_awkward_payloads_at_width_two(spark):
    rows = [(i, None if v is None else v.encode()) for i, (v, _, _) in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, "offset long, value binary")
    got = {r.offset: r for r in codec.decode(df, keep=("offset",), width=2).collect()}
    for i, (_, reason, label) in enumerate(AWKWARD):
        r = got[i]
        if reason == "valid":
            assert r.status == "valid" and r.reason is None, AWKWARD[i]
            assert r.label == label, AWKWARD[i]
            assert len(r.signal) == 2
        else:
            assert r.status == "rejected" and r.reason == reason, AWKWARD[i]
            assert r.signal is None and r.label is None


finite = st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=20, deadline=None)
@given(st.lists(finite, min_size=3, max_size=3), st.sampled_from([0, 1]))
def test_encode_then_decode_gives_back_the_doubles(spark, values, label):
    df = spark.createDataFrame([(values, label)], "signal array<double>, label long")
    enc = df.select(codec.encode_beat(F.col("signal"), F.col("label"), width=3).alias("value"))
    payload = json.loads(enc.collect()[0].value)
    assert all(isinstance(v, str) for v in payload.values())
    back = codec.decode(enc, keep=(), width=3).collect()[0]
    assert back.status == "valid" and back.label == label
    assert back.signal == values


def test_encode_writes_non_finite_and_skips_null(spark):
    df = spark.createDataFrame([([float("nan"), float("-inf"), None], None)], "signal array<double>, label long")
    payload = json.loads(df.select(codec.encode_beat(F.col("signal"), F.col("label"), width=3)).collect()[0][0])
    assert payload == {"t1": "NaN", "t2": "-Infinity"}


def test_header_named_fields(spark):
    lines = [
        ("a.csv", 1, "﻿t1,t2,t2,label\r"),
        ("a.csv", 2, "1, 2 ,3,1\r"),
        ("a.csv", 3, ""),
        ("a.csv", 4, "4,5"),
        ("a.csv", 5, "6,7,8,0,extra"),
        ("a.csv", 6, "9,10,11"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {r.line_no: dict(zip(r.names, r.values)) for r in csvlines.named_fields(df).collect()}
    assert got == {
        2: {"t1": "1", "t2": "3", "label": "1"},
        4: {"t1": "4", "t2": "5"},
        5: {"t1": "6", "t2": "8", "label": "0"},
        6: {"t1": "9", "t2": "11"},
    }


def test_typed_lines_reasons(spark):
    width = 3
    lines = [
        ("b.csv", 1, "t1,t2,t3,label"),
        ("b.csv", 2, "0.1,0.2,0.3,1"),
        ("b.csv", 3, "0.1,0.2,0.3,1.0\r"),
        ("b.csv", 4, "0.1,0.2,0.3"),
        ("b.csv", 5, "0.1,,0.3,1"),
        ("b.csv", 6, "0.1,NaN,0.3,1"),
        ("b.csv", 7, "0.1,0.2,0.3,0.5"),
        ("b.csv", 8, " 0.1 , 0.2 ,0.3, 0 "),
        ("b.csv", 9, "0.1,0.2,0.3,1,9"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {r.line_no: (r.reason, r.label) for r in csvlines.typed_fields(df, width).collect()}
    assert got == {
        2: (None, 1), 3: (None, 1), 4: ("field_count", None), 5: ("not_a_number", None),
        6: ("not_finite", None), 7: ("bad_label", None), 8: (None, 0), 9: ("field_count", None),
    }
    assert not any(math.isnan(x) for r in csvlines.typed_fields(df, width).collect() if r.signal for x in r.signal)


def test_published_samples_read_back_exactly(spark, sf001):
    from sigclass.plans import common, messaging

    published = messaging.samples_publish(spark, sf001)
    beats = {r.sample_id: (r.signal, r.label) for r in common.labelled_beats(spark, sf001).collect()}
    topics = {1: "ecg.abnormal", 0: "ecg.normal"}
    rows = published.collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/beat_samples.parquet").count()
    for r in rows:
        signal, label = beats[r.sample_id]
        payload = json.loads(r.value)
        assert r.topic == topics.get(label, "ecg.live") and r.key == str(r.sample_id)
        for i, x in enumerate(signal):
            text = payload.get(f"t{i + 1}")
            if x is None:
                assert text is None
            elif math.isnan(x):
                assert text == "NaN"
            else:
                assert float(text) == x
        assert payload.get("label") == (None if label is None else str(label))


def test_payload_must_be_one_json_object(spark):
    good = '{"t1":"1","t2":2}'
    cases = {
        good + good: "malformed", good + " junk {}": "malformed", good + "," + good: "malformed", f"[{good}]": "malformed",
        "{'t1':'1','t2':'2'}": "malformed", '{"t1":NaN,"t2":1}': "malformed", '{"t1":"NaN","t2":1}': "not_finite",
        good + "\r\n": None, "\t " + good: None,
    }
    table = spark.createDataFrame([(i, bytearray(c.encode())) for i, c in enumerate(cases)], "offset long, value binary")
    found = {r.offset: r.reason for r in codec.decode(table, ("offset",), width=2).collect()}
    assert found == dict(enumerate(cases.values()))
