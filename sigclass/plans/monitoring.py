"""Jobs for the staff who watch live monitoring: whom an alert concerns, how the
people under monitoring do, and whether live scores still look like those in training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigclass import session
from sigclass.operators import calibration, drift, heartbeats, metrics, models, records, wearers
from sigclass.plans import common, sqlparts, streams, training
from sigclass.sources import tables
from sigclass.streaming import aggregates, scoring

ALERTS = "topic string, partition int, offset long, device string, event_time timestamp, score double, subject_id long, site string"
RISKS = (
    "subject_id long, site string, n_scored long, n_alerts long, n_devices long, mean_score double, last_time timestamp, last_score double"
)
SCREENED = (
    "record_id long, subject_id long, recorded_at timestamp, n_beats int, score double, prediction double, status string, reason string"
)
EPISODES = (
    "subject_id long, started_at timestamp, ended_at timestamp, site string, n_alerts long, n_devices long, max_score double"
)
DRIFT = "day date, n_scored long, mean_score double, baseline_mean double, distance double"


def _stored(df: DataFrame, job: str) -> DataFrame:
    path = session.run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(wearers.worn_periods(tables.device_assignments(spark, data_dir)), "worn_periods")


def _sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.subjects(spark, data_dir).groupBy(F.col("subject_id").alias("_subject")).agg(F.min("site").alias("site"))


def _attributed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream of alerts with the person who wore the device at that moment."""
    scored = scoring.score_messages(streams.message_stream(spark, data_dir), common.fixed_model(spark, data_dir))
    return wearers.with_subject(scoring.alerts(scored), _periods(spark, data_dir), "event_time")


@common.needs_training_beats(ALERTS)
def stream_alerts_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every streamed alert with the person who wore the device at that moment, and
    their site. Alerts nobody can be found for stay, with neither."""
    sites = _stored(_sites(spark, data_dir), "sites")
    named = _attributed_alerts(spark, data_dir).join(sites, F.col("subject_id") == F.col("_subject"), "left").drop("_subject")
    return streams.run_append(spark, named, "stream_alerts_by_subject")


@common.needs_training_beats(EPISODES)
def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's streamed alerts grouped into episodes without a gap of over an hour,
    across devices: one warning per event instead of one per heartbeat. The stream keeps
    alerts per person, device and hour up to date; a late one can thus still join two episodes."""
    alerts = _attributed_alerts(spark, data_dir).where("subject_id IS NOT NULL")
    spells = streams.run_changelog(spark, aggregates.alert_spells(alerts), "stream_alert_episodes", ["subject_id", "device", "span"])
    named = aggregates.episodes(spells).join(_sites(spark, data_dir), F.col("subject_id") == F.col("_subject"), "left")
    return named.select("subject_id", "started_at", "ended_at", "site", "n_alerts", "n_devices", "max_score")


@common.needs_training_beats(calibration.LEVELS)
def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of MI actually seen at each score of the fixed pipeline, on the valid test
    beats, as levels that rise with the score. The calibration is saved as model 'calibration';
    ``calibration.with_likelihood`` applies it to new scores."""
    test = common.valid_split_beats(spark, data_dir).where("split = 'test'").select("label", "signal")
    scored = models.score(common.fixed_model(spark, data_dir), test).select("score", "label").checkpoint()
    if scored.isEmpty():
        return spark.createDataFrame([], calibration.LEVELS)
    fitted = calibration.fit(scored)
    fitted.write().overwrite().save(common.model_path(spark, data_dir, "calibration"))
    return calibration.levels(scored, fitted)


def subject_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person under monitoring, whichever devices they wore: site, scored messages,
    alerts, devices, mean score, and time and score of their latest message."""
    if not common.can_train(spark, data_dir):
        return spark.createDataFrame([], RISKS)
    scored = scoring.score_messages(tables.ecg_messages(spark, data_dir), common.fixed_model(spark, data_dir)).where("status = 'scored'")
    narrow = scored.select("topic", "partition", "offset", "timestamp", "device", "score")
    worn = wearers.with_subject(narrow, _periods(spark, data_dir), "timestamp").where("subject_id IS NOT NULL")
    latest = F.max_by(F.struct("timestamp", "score"), F.struct("timestamp", "offset", "partition", "topic"))
    # Messages of one device are added up first: counting devices is then a plain count.
    per_device = worn.groupBy("subject_id", "device").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(scoring.is_alert(F.col("score"))).alias("alerts"), F.sum("score").alias("total"),
        F.max(F.struct("timestamp", "offset", "partition", "topic")).alias("at"), latest.alias("latest"),
    )
    people = per_device.groupBy("subject_id").agg(
        F.sum("n").alias("n_scored"), F.sum("alerts").alias("n_alerts"), F.count("device").alias("n_devices"),
        (F.sum("total") / F.sum("n")).alias("mean_score"), F.max_by("latest", "at").alias("latest"),
    )
    people = people.join(_sites(spark, data_dir), F.col("subject_id") == F.col("_subject"), "left")
    return people.select(
        "subject_id", "site", "n_scored", "n_alerts", "n_devices", "mean_score",
        F.col("latest.timestamp").alias("last_time"), F.col("latest.score").alias("last_score"),
    )


def live_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: scored messages, their mean score, that of the training beats, and
    the distance between the two distributions (see ``drift.score_distance``)."""
    if not common.can_train(spark, data_dir):
        return spark.createDataFrame([], DRIFT)
    model = common.fixed_model(spark, data_dir)
    baseline = models.score(model, common.train_rows(spark, data_dir).select("signal")).select("score").checkpoint()
    live = scoring.score_messages(tables.ecg_messages(spark, data_dir), model).where("status = 'scored'")
    live = live.select(F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int")).alias("day"), "score").checkpoint()
    means = live.groupBy("day").agg(F.avg("score").alias("mean_score"))
    usual = baseline.agg(F.avg("score")).first()[0]
    return drift.score_distance(live, baseline, "day").join(means, "day").select(
        "day", F.col("n").alias("n_scored"), "mean_score", F.lit(usual).alias("baseline_mean"), "distance"
    )


def screen_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One probability of MI per lead-II recording of the archive, whatever diagnosis is on
    file: the mean over its heartbeats, each scored by the saved logistic pipeline.
    Recordings that no beat can be cut from are rejected with their reason."""
    if common.train_rows(spark, data_dir).select("label").distinct().count() < 2:
        return spark.createDataFrame([], SCREENED)
    keep = ("subject_id", "recorded_at")
    lead = records.normalize_text(F.col("lead")) == records.LEAD
    found = _stored(heartbeats.find_peaks(tables.ecg_records(spark, data_dir).where(lead), keep), "screen_recordings")
    beats = models.score(training.saved_model(spark, data_dir, "logistic"), heartbeats.cut_beats(found, ()).select("record_id", "signal"))
    scores = beats.groupBy(F.col("record_id").alias("_record")).agg(F.count("*").cast("int").alias("n_beats"), F.avg("score").alias("score"))
    screened = found.join(scores, F.col("record_id") == F.col("_record"), "left").select(
        "record_id", *keep, F.coalesce("n_beats", F.lit(0)).alias("n_beats"), "score",
        F.when(F.col("score").isNotNull(), metrics.predict(F.col("score"))).alias("prediction"),
        F.when(F.col("reason").isNull(), F.lit("scored")).otherwise(F.lit("rejected")).alias("status"), "reason",
    )
    return _stored(screened, "screen_recordings")


# DuckDB statements of what the jobs above return, for their tests.
_ATTRIBUTED = (
    'SELECT * FROM (SELECT m.*, a.subject_id, row_number() OVER (PARTITION BY m.topic, m."partition", m."offset" '
    "ORDER BY a.valid_from DESC NULLS LAST, a.assignment_id DESC) AS choice "
    f"FROM ({sqlparts.SCORED_MESSAGES}) m LEFT JOIN device_assignments a ON a.device_id = m.device "
    "AND a.valid_from <= m.timestamp AND (a.valid_to IS NULL OR m.timestamp < a.valid_to) "
    "WHERE m.status = 'scored') WHERE choice = 1"
)
STREAM_ALERTS_BY_SUBJECT_SQL = (
    'SELECT topic, "partition", "offset", device, timestamp AS event_time, score, subject_id, site '
    f"FROM ({_ATTRIBUTED}) LEFT JOIN subjects USING (subject_id) WHERE score > 0.5"
)
SUBJECT_RISK_SUMMARY_SQL = (
    "SELECT subject_id, any_value(site) AS site, count(*) AS n_scored, count(*) FILTER (score > 0.5) AS n_alerts, "
    "count(DISTINCT device) AS n_devices, avg(score) AS mean_score, max(timestamp) AS last_time, "
    'arg_max(score, (timestamp, "offset", "partition", topic)) AS last_score '
    f"FROM ({_ATTRIBUTED}) LEFT JOIN subjects USING (subject_id) WHERE subject_id IS NOT NULL GROUP BY subject_id"
)
STREAM_ALERT_EPISODES_SQL = (
    "SELECT subject_id, min(event_time) AS started_at, max(event_time) AS ended_at, any_value(site) AS site, count(*) AS n_alerts, "
    "count(DISTINCT device) AS n_devices, max(score) AS max_score FROM (SELECT *, sum(begins) OVER "
    "(PARTITION BY subject_id ORDER BY event_time, begins DESC ROWS UNBOUNDED PRECEDING) AS episode FROM (SELECT *, coalesce("
    "event_time - lag(event_time) OVER (PARTITION BY subject_id ORDER BY event_time) > INTERVAL 60 MINUTE, true)::INT AS begins "
    f"FROM ({STREAM_ALERTS_BY_SUBJECT_SQL}) WHERE subject_id IS NOT NULL)) GROUP BY subject_id, episode"
)
# The likelihood at a score is the greatest, over all scores up to it, of the least share of
# class 1 in any stretch from there to this score or further.
CALIBRATE_SCORES_SQL = (
    "WITH scores AS (SELECT score, count(*) AS n, sum(label) AS pos "
    f"FROM ({sqlparts.FIXED_SCORED}) WHERE split = 'test' GROUP BY score), "
    "sums AS (SELECT *, row_number() OVER o AS i, sum(n) OVER o AS all_n, sum(pos) OVER o AS all_pos FROM scores WINDOW o AS (ORDER BY score)), "
    "stretches AS (SELECT a.i AS a, b.i AS b, (b.all_pos - a.all_pos + a.pos) / (b.all_n - a.all_n + a.n) AS share "
    "FROM sums a JOIN sums b ON a.i <= b.i), "
    "least AS (SELECT b AS i, min(share) OVER (PARTITION BY a ORDER BY b DESC) AS share FROM stretches), "
    "fitted AS (SELECT i, max(share) AS likelihood FROM least GROUP BY i) "
    "SELECT (row_number() OVER (ORDER BY likelihood))::INT AS level, min(score) AS score_from, max(score) AS score_to, "
    "sum(n)::BIGINT AS n, sum(pos)::BIGINT AS n_pos, likelihood FROM sums JOIN fitted USING (i) GROUP BY likelihood"
)
LIVE_DRIFT_REPORT_SQL = (
    f"WITH live AS (SELECT timestamp::DATE AS day, score FROM ({sqlparts.SCORED_MESSAGES}) WHERE status = 'scored'), "
    f"base AS (SELECT score FROM ({sqlparts.FIXED_SCORED}) WHERE split = 'train'), "
    "points AS (SELECT DISTINCT score AS v FROM (SELECT score FROM live UNION ALL SELECT score FROM base)), "
    "days AS (SELECT day, count(*) AS n_scored, avg(score) AS mean_score FROM live GROUP BY day), "
    "own AS (SELECT day, v, coalesce(n, 0) AS n FROM days CROSS JOIN points "
    "LEFT JOIN (SELECT day, score AS v, count(*) AS n FROM live GROUP BY ALL) USING (day, v)), "
    "other AS (SELECT v, sum(coalesce(n, 0)) OVER (ORDER BY v) / (SELECT count(*) FROM base) AS share "
    "FROM points LEFT JOIN (SELECT score AS v, count(*) AS n FROM base GROUP BY v) USING (v)) "
    "SELECT day, n_scored, mean_score, (SELECT avg(score) FROM base) AS baseline_mean, max(abs(own_share - share)) AS distance "
    "FROM (SELECT day, v, n_scored, mean_score, sum(n) OVER (PARTITION BY day ORDER BY v) / n_scored AS own_share "
    "FROM own JOIN days USING (day)) JOIN other USING (v) GROUP BY day, n_scored, mean_score"
)
