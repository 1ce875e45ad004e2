"""Pieces of DuckDB SQL that restate what the jobs compute, over the input
tables registered as views under their names. The jobs' tests compare each
job with its statement; the pieces here are shared by those statements."""

from __future__ import annotations

from sigclass.config import TRAIN_HASH_LIMIT, WIDTH

POSITIONS = range(1, WIDTH + 1)
T_COLUMNS = ", ".join(f"t{i}" for i in POSITIONS)
T_LIST = f"[{T_COLUMNS}]"
ALL_PRESENT = " AND ".join(f"t{i} IS NOT NULL" for i in POSITIONS)
ALL_FINITE = " AND ".join(f"isfinite(t{i})" for i in POSITIONS)
VALID_LABEL = "coalesce(label IN (0, 1), false)"
BEAT_REASON = (
    f"CASE WHEN NOT {VALID_LABEL} THEN 'bad_label' "
    f"WHEN NOT ({ALL_PRESENT}) THEN 'missing_point' "
    f"WHEN NOT ({ALL_FINITE}) THEN 'not_finite' END"
)


def split_of(key: str) -> str:
    """'train' or 'test' from the seeded md5 hash of ``key``."""
    return (
        f"CASE WHEN ('0x' || substr(md5('42:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT < {TRAIN_HASH_LIMIT} "
        "THEN 'train' ELSE 'test' END"
    )


VALID_BEATS = (
    f"SELECT sample_id, subject_id, source_file, label, {T_COLUMNS}, {split_of('sample_id')} AS split "
    f"FROM beat_samples WHERE {VALID_LABEL} AND {ALL_PRESENT} AND {ALL_FINITE}"
)


def _mean(first: int, last: int) -> str:
    return "(" + " + ".join(f"t{i}" for i in range(first, last + 1)) + f") / {float(last - first + 1)}"


# The model-free score: mean of t10..t29 minus mean of t35..t49.
SCORE_F = f"({_mean(10, 29)} - {_mean(35, 49)})"

MODEL_FREE_SCORED = (
    f"SELECT sample_id, subject_id, split, label, {SCORE_F} AS score, "
    f"CASE WHEN {SCORE_F} > 0 THEN 1 ELSE 0 END AS prediction FROM ({VALID_BEATS})"
)

_FIXED_POSITIONS = [*range(10, 30), *range(35, 50)]
FIXED_BOUNDS = (
    "SELECT "
    + ", ".join(f"min(t{i}) AS lo{i}, max(t{i}) AS hi{i}" for i in _FIXED_POSITIONS)
    + f" FROM ({VALID_BEATS}) WHERE split = 'train'"
)


def _scaled(i: int) -> str:
    return f"(CASE WHEN hi{i} > lo{i} THEN (t{i} - lo{i}) / (hi{i} - lo{i}) ELSE 0.5 END)"


# The fixed pipeline: z = -1 + 0.75 * (s10 + ... + s29) - 0.75 * (s35 + ... + s49).
FIXED_Z = (
    "(-1 + 0.75 * (" + " + ".join(_scaled(i) for i in range(10, 30)) + ")"
    " - 0.75 * (" + " + ".join(_scaled(i) for i in range(35, 50)) + "))"
)
FIXED_SCORED = (
    f"SELECT sample_id, split, label, 1.0 / (1.0 + exp(-{FIXED_Z})) AS score "
    f"FROM ({VALID_BEATS}) CROSS JOIN ({FIXED_BOUNDS})"
)


def confusion_columns(label: str = "label", prediction: str = "prediction") -> str:
    """count(*) as n and the four cells."""
    return (
        f"count(*) AS n, count(*) FILTER ({label} = 1 AND {prediction} = 1) AS tp, "
        f"count(*) FILTER ({label} = 0 AND {prediction} = 1) AS fp, "
        f"count(*) FILTER ({label} = 0 AND {prediction} = 0) AS tn, "
        f"count(*) FILTER ({label} = 1 AND {prediction} = 0) AS fn"
    )


RATES = (
    "CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy, "
    "CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity, "
    "CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity, "
    "CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, "
    "CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1"
)


def auc_by(rows: str, by: list[str]) -> str:
    """Per group of ``by``: p, n_neg and the exact AUC of rows (score, label)."""
    keys = ", ".join(by)
    sel = f"{keys}, " if by else ""
    part = f"PARTITION BY {keys} " if by else ""
    group = f"GROUP BY {keys}" if by else ""
    return (
        f"WITH per AS (SELECT {sel}score, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg "
        f"FROM ({rows}) GROUP BY {sel}score), "
        f"cum AS (SELECT *, coalesce(sum(neg) OVER ({part}ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM per) "
        f"SELECT {sel}coalesce(sum(pos), 0)::BIGINT AS p, coalesce(sum(neg), 0)::BIGINT AS n_neg, "
        "CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS roc_auc "
        f"FROM cum {group}"
    )


def report_by(rows: str, by: list[str]) -> str:
    """The full evaluation report of rows (score, label, prediction) per group."""
    keys = ", ".join(by)
    counts = (
        f"SELECT {keys}, n::BIGINT AS n, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn, {RATES} "
        f"FROM (SELECT {keys}, {confusion_columns()} FROM ({rows}) GROUP BY {keys})"
    )
    on = " AND ".join(f"c.{k} IS NOT DISTINCT FROM a.{k}" for k in by)
    return (
        f"SELECT c.*, a.roc_auc FROM ({counts}) c LEFT JOIN ({auc_by(rows, by)}) a ON {on}"
    )


DISTINCT_RECORDS = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS _rn FROM ecg_records) WHERE _rn = 1"


def normalized(col: str) -> str:
    """Trimmed of white space and lower-cased."""
    return f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"


COHORT = (
    f"SELECT *, CASE {normalized('diagnosis')} WHEN 'myocardial infarction' THEN 1 WHEN 'healthy control' THEN 0 END::BIGINT AS label "
    f"FROM ({DISTINCT_RECORDS}) WHERE {normalized('lead')} = 'ii' "
    f"AND {normalized('diagnosis')} IN ('myocardial infarction', 'healthy control')"
)

DOWNSAMPLE_K = "CASE WHEN sampling_hz > 0 AND sampling_hz % 125 = 0 THEN (sampling_hz // 125)::INT END"


def downsampled(signal: str, k: str) -> str:
    return f"list_transform(range(0, len({signal}), {k}), lambda j: {signal}[j + 1])"


def crop_padded(signal: str, width: int = WIDTH) -> str:
    return (
        f"CASE WHEN {signal} IS NOT NULL THEN list_concat({signal}[1:{width}], "
        f"list_transform(range(greatest({width} - len({signal}), 0)), lambda x: 0.0::DOUBLE)) END"
    )


def filled(signal: str) -> str:
    return f"list_transform({signal}, lambda x: CASE WHEN x IS NULL OR isnan(x) THEN 0.0 ELSE x END)"


# Decoding of message payloads: a whole JSON object, then t1..t187 as trimmed
# text, each a number, a NaN/infinity spelling or neither.
_NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_NON_FINITE = "('nan', '+nan', '-nan', 'inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')"
_PATHS = "[" + ", ".join(f"'$.t{i}'" for i in POSITIONS) + "]"


def _is_number(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{_NUMBER_RE}'), false)"


DECODED_MESSAGES = (
    "WITH m AS (SELECT *, decode(value) AS _text FROM ecg_messages), "
    "w AS (SELECT *, CASE WHEN coalesce(json_valid(_text), false) THEN json_type(_text) = 'OBJECT' "
    "ELSE false END AS _whole FROM m), "
    f"p AS (SELECT *, CASE WHEN _whole THEN list_transform(json_extract_string(_text, {_PATHS}), lambda x: trim(x)) END AS _t, "
    "CASE WHEN _whole THEN trim(json_extract_string(_text, '$.label')) END AS _label FROM w), "
    "r AS (SELECT *, CASE WHEN NOT _whole THEN 'malformed' "
    f"WHEN list_count(_t) < {WIDTH} THEN 'missing_feature' "
    f"WHEN len(list_filter(_t, lambda x: NOT ({_is_number('x')} OR lower(x) IN {_NON_FINITE}))) > 0 THEN 'not_a_number' "
    f"WHEN len(list_filter(_t, lambda x: NOT ({_is_number('x')} AND isfinite(TRY_CAST(x AS DOUBLE))))) > 0 THEN 'not_finite' "
    "END AS reason FROM p) "
    'SELECT topic, "partition", "offset", timestamp, decode(key) AS device, '
    "CASE WHEN reason IS NULL THEN list_transform(_t, lambda x: CAST(x AS DOUBLE)) END AS signal, "
    f"CASE WHEN reason IS NULL AND {_is_number('_label')} AND TRY_CAST(_label AS DOUBLE) IN (0, 1) "
    "THEN TRY_CAST(_label AS DOUBLE)::BIGINT END AS label, "
    "CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status, reason, _text AS payload FROM r"
)


def _scaled_element(i: int) -> str:
    return f"(CASE WHEN hi{i} > lo{i} THEN (signal[{i}] - lo{i}) / (hi{i} - lo{i}) ELSE 0.5 END)"


# The fixed pipeline applied to decoded messages: score and prediction of
# valid ones, NULL for rejected ones; status 'scored' or 'rejected'.
_MESSAGE_Z = (
    "(-1 + 0.75 * (" + " + ".join(_scaled_element(i) for i in range(10, 30)) + ")"
    " - 0.75 * (" + " + ".join(_scaled_element(i) for i in range(35, 50)) + "))"
)
SCORED_MESSAGES = (
    'SELECT topic, "partition", "offset", timestamp, device, label, score, '
    "CASE WHEN score IS NOT NULL THEN CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE END AS prediction, "
    "CASE WHEN status = 'valid' THEN 'scored' ELSE 'rejected' END AS status, reason FROM ("
    f"SELECT d.*, CASE WHEN d.status = 'valid' THEN 1.0 / (1.0 + exp(-{_MESSAGE_Z})) END AS score "
    f"FROM ({DECODED_MESSAGES}) d CROSS JOIN ({FIXED_BOUNDS}))"
)


def field_reason(texts: str, missing: str, not_a_number: str, not_finite: str) -> str:
    """The first failing rule over a list of trimmed field texts, as in the
    message decoding: a missing field, a field that is not a number, a NaN or
    infinity."""
    return (
        f"CASE WHEN list_count({texts}) < {WIDTH} THEN '{missing}' "
        f"WHEN len(list_filter({texts}, lambda x: NOT ({_is_number('x')} OR lower(x) IN {_NON_FINITE}))) > 0 "
        f"THEN '{not_a_number}' "
        f"WHEN len(list_filter({texts}, lambda x: NOT ({_is_number('x')} AND isfinite(TRY_CAST(x AS DOUBLE))))) > 0 "
        f"THEN '{not_finite}' END"
    )


def binary_label(text: str) -> str:
    """0 or 1 from a trimmed number text; NULL otherwise."""
    return f"CASE WHEN {_is_number(text)} AND TRY_CAST({text} AS DOUBLE) IN (0, 1) THEN TRY_CAST({text} AS DOUBLE)::BIGINT END"


TYPED_REPLAY_LINES = (
    "WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM replay_lines WHERE line_no > 1), "
    "f AS (SELECT file_name, line_no, string_split(line, ',') AS fs FROM l WHERE line <> ''), "
    f"t AS (SELECT *, list_transform(fs[1:{WIDTH}], lambda x: trim(x)) AS _t, trim(fs[{WIDTH + 1}]) AS _label FROM f), "
    f"r AS (SELECT *, CASE WHEN len(fs) <> {WIDTH + 1} THEN 'field_count' ELSE "
    f"coalesce({field_reason('_t', 'not_a_number', 'not_a_number', 'not_finite')}, "
    f"CASE WHEN ({binary_label('_label')}) IS NULL THEN 'bad_label' END) END AS reason FROM t) "
    "SELECT file_name, line_no, CASE WHEN reason IS NULL THEN list_transform(_t, lambda x: CAST(x AS DOUBLE)) END AS signal, "
    f"CASE WHEN reason IS NULL THEN {binary_label('_label')} END AS label, "
    "CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status, reason FROM r"
)


def _named(field: str) -> str:
    """The text under header name ``field`` on a line (its last occurrence
    within the line's fields), trimmed."""
    return f"trim(fs[list_filter(range(1, least(len(hn), len(fs)) + 1), lambda j: hn[j] = {field})[-1]])"


_T_FIELD = _named("'t' || i")
_LABEL_FIELD = _named("'label'")

# Replay lines published as messages and read back: each data line pairs the
# header names of its file with its fields, then decodes and scores as a message.
REPLAY_SCORED = (
    "WITH raw AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM replay_lines), "
    "h AS (SELECT file_name, string_split(regexp_replace(line, '^' || chr(65279), ''), ',') AS hn FROM raw WHERE line_no = 1), "
    "d AS (SELECT file_name, line_no, string_split(line, ',') AS fs FROM raw WHERE line_no > 1 AND line <> ''), "
    "t AS (SELECT file_name, line_no, CASE WHEN starts_with(file_name, 'replay_abnormal') THEN 'ecg.abnormal' "
    "WHEN starts_with(file_name, 'replay_normal') THEN 'ecg.normal' END AS topic, "
    f"list_transform(range(1, {WIDTH + 1}), lambda i: {_T_FIELD}) AS _t, "
    f"{_LABEL_FIELD} AS _label FROM d JOIN h USING (file_name)), "
    f"r AS (SELECT *, {field_reason('_t', 'missing_feature', 'not_a_number', 'not_finite')} AS reason FROM t), "
    "dec AS (SELECT file_name, line_no, topic, reason, "
    "CASE WHEN reason IS NULL THEN list_transform(_t, lambda x: CAST(x AS DOUBLE)) END AS signal, "
    f"CASE WHEN reason IS NULL THEN {binary_label('_label')} END AS label FROM r WHERE topic IS NOT NULL) "
    "SELECT file_name, line_no, topic, label, score, "
    "CASE WHEN score IS NOT NULL THEN CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE END AS prediction, "
    "CASE WHEN reason IS NULL THEN 'scored' ELSE 'rejected' END AS status, reason FROM ("
    f"SELECT dec.*, CASE WHEN reason IS NULL THEN 1.0 / (1.0 + exp(-{_MESSAGE_Z})) END AS score "
    f"FROM dec CROSS JOIN ({FIXED_BOUNDS}))"
)


# Replay lines as published messages: header names paired with the line's
# fields as far as both go, a repeated name keeping its last field.
REPLAY_MESSAGES = (
    "WITH raw AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM replay_lines), "
    "h AS (SELECT file_name, string_split(regexp_replace(line, '^' || chr(65279), ''), ',') AS hn FROM raw WHERE line_no = 1), "
    "d AS (SELECT file_name, line_no, string_split(line, ',') AS fs FROM raw WHERE line_no > 1 AND line <> ''), "
    "k AS (SELECT d.*, hn, least(len(hn), len(fs)) AS m FROM d JOIN h USING (file_name)), "
    "u AS (SELECT *, list_filter(range(1, m + 1), lambda j: NOT list_contains(hn[j + 1:m], hn[j])) AS keep FROM k) "
    "SELECT * FROM (SELECT CASE WHEN starts_with(file_name, 'replay_abnormal') THEN 'ecg.abnormal' "
    "WHEN starts_with(file_name, 'replay_normal') THEN 'ecg.normal' END AS topic, file_name, line_no, "
    "to_json(map_from_entries(list_transform(keep, lambda j: {'k': hn[j], 'v': fs[j]})))::VARCHAR AS value FROM u) "
    "WHERE topic IS NOT NULL"
)
