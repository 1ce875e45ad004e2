"""Constants of the beat-classification workload.

The values below fix what the training and scoring jobs compute, so they are
gathered here in one place: beat width, label coding, split rule and the
hyperparameters of the three classifiers.
"""

from __future__ import annotations

# A prepared beat: 187 amplitudes at 125 Hz, named t1..t187, then the label.
WIDTH = 187
SAMPLE_RATE_HZ = 125
AMPLITUDE_PREFIX = "t"
LABEL = "label"

# Class 1 (myocardial infarction) is the positive class; 0 is healthy.
POSITIVE = 1
NEGATIVE = 0

# Train/test split: 75/25 with seed 42. The keyed split sends a row to train
# when the first 8 hex digits of md5('42:' || key) are below 0.75 * 2**32.
SPLIT_SEED = 42
TRAIN_FRACTION = 0.75
TRAIN_HASH_LIMIT = 3221225472

# Classifier settings of the training jobs.
LOGISTIC_PARAMS = {"maxIter": 1000, "regParam": 0.01}
FOREST_PARAMS = {"numTrees": 100, "maxDepth": 10, "seed": 42, "impurity": "gini"}
MLP_PARAMS = {"layers": [187, 128, 64, 32, 2], "maxIter": 200, "blockSize": 128, "seed": 42}

# Decision threshold on the class-1 probability: predict 1 only above it.
THRESHOLD = 0.5

# Topics of the message log: one per class, plus unlabelled live traffic.
TOPIC_NORMAL = "ecg.normal"
TOPIC_ABNORMAL = "ecg.abnormal"
TOPIC_LIVE = "ecg.live"

# Columns of a message log, as Spark's Kafka source exposes them.
MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def amplitude_names(width: int = WIDTH) -> list[str]:
    """Names of the amplitude columns, t1..t<width>, in order."""
    return [f"{AMPLITUDE_PREFIX}{i}" for i in range(1, width + 1)]
