"""DataFrame operators: beat quality and splits, scaling and classifier
pipelines, evaluation metrics, distributed running totals, the message codec,
CSV lines keyed by their header, and raw-record preparation."""
