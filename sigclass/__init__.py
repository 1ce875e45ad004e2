"""Classification of fixed-length heartbeat signals with Spark.

Beats are prepared, split, scaled and classified with MLlib pipelines,
evaluated with DataFrame aggregates, published as JSON messages and scored on
message streams with Structured Streaming. The jobs live in
:mod:`sigclass.plans`; each takes a session and a data folder.
"""
