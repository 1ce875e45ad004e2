"""Plan shapes that the jobs rely on for speed at scale, read through EXPLAIN."""

from __future__ import annotations

import uuid

from sigclass.operators import messages as codec
from sigclass.plans import recordings, splitting
from sigclass.sources import tables


def explained(spark, df) -> str:
    view = f"v_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        return spark.sql(f"EXPLAIN EXTENDED SELECT * FROM {view}").collect()[0][0]
    finally:
        spark.catalog.dropTempView(view)


def optimized(plan: str) -> str:
    return plan.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]


def test_a_filter_on_decoded_rows_parses_each_payload_once(spark, sf001):
    decoded = codec.decode(tables.ecg_messages(spark, sf001))
    filtered = decoded.where("status = 'valid' AND label = 1")
    assert optimized(explained(spark, filtered)).count("from_json(") == 1


def test_keyed_split_reads_only_the_key(spark, sf001):
    plan = explained(spark, splitting.keyed_split(spark, sf001))
    physical = plan.split("== Physical Plan ==")[1]
    assert "ReadSchema: struct<sample_id:bigint>" in physical


def test_cohort_is_selected_before_the_shuffle(spark, sf001):
    physical = explained(spark, recordings.select_cohort(spark, sf001)).split("== Physical Plan ==")[1]
    exchange = physical.index("Exchange hashpartitioning(record_id")
    lead_filter = physical.index("regexp_replace(lead")
    assert lead_filter > exchange


def test_recordings_are_shortened_before_the_shuffle(spark, sf001):
    for job in (recordings.downsample_signal, recordings.crop_pad_signal, recordings.record_quality_report):
        physical = explained(spark, job(spark, sf001)).split("== Physical Plan ==")[1]
        # Plans print from the result down to the scan.
        assert physical.index("filter(") > physical.index("Exchange hashpartitioning(record_id")
