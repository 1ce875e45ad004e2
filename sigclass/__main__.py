"""Train, score and run jobs from the command line.

    python -m sigclass train MODEL CSV... [--kind KIND]
    python -m sigclass score MODEL LOG SINK --checkpoint PATH [--topic NAME]...
    python -m sigclass JOB DATA_DIR [--out PATH] [--master URL] [--rows N]

``train`` fits a pipeline on class CSV files or folders and saves it at MODEL.
``score`` scores the messages of a log folder with it and appends them to SINK;
run again with the same checkpoint, it goes on where it stopped.

JOB is a job name such as ``train_evaluate_logistic`` or
``stream_score_saved_model``; ``python -m sigclass --list`` prints them all.
The result is written as Parquet to PATH, or its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sigclass.operators import models, serving
from sigclass.plans import beats, evaluation, fixed, messaging, monitoring, recordings, retraining, splitting, streams, training, tuning
from sigclass.session import build_session

MODULES = (beats, splitting, evaluation, fixed, training, messaging, recordings, streams, monitoring, tuning, retraining)


def jobs() -> dict:
    """Every job of the plans: public functions of (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found


def train(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="python -m sigclass train", description="Train and save a classifier.")
    parser.add_argument("model", help="where to save the pipeline; an earlier one is replaced")
    parser.add_argument("files", nargs="+", help="class CSV files or folders")
    parser.add_argument("--kind", choices=models.MODEL_KINDS, default="logistic")
    parser.add_argument("--master", help="Spark master URL (default: the cluster's)")
    args = parser.parse_args(argv)
    spark = build_session("sigclass-train", master=args.master)
    training.train_from_files(spark, args.files, args.model, args.kind).show()
    return 0


def score(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="python -m sigclass score", description="Score the messages of a log.")
    parser.add_argument("model", help="a saved pipeline, or a folder that holds the one in service")
    parser.add_argument("log", help="the message log's folder")
    parser.add_argument("sink", help="folder that scored messages are appended to")
    parser.add_argument("--checkpoint", required=True, help="folder that remembers which messages are done")
    parser.add_argument("--topic", action="append", help="score only this topic; may be repeated")
    parser.add_argument("--master", help="Spark master URL (default: the cluster's)")
    args = parser.parse_args(argv)
    spark = build_session("sigclass-score", master=args.master)
    model = models.load(serving.current(spark, args.model) or args.model)
    streams.start_scoring(spark, args.log, model, args.sink, args.checkpoint, topics=args.topic).awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] in (["train"], ["score"]):
        return {"train": train, "score": score}[argv[0]](argv[1:])
    parser = argparse.ArgumentParser(prog="python -m sigclass", description="Run one beat-classification job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--master", help="Spark master URL (default: the cluster's)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list:
        for name in sorted(known):
            print(name)
        return 0
    if args.job not in known or not args.data_dir:
        parser.error(f"give a job ({', '.join(sorted(known)[:5])}, ... see --list) and a data folder")
    spark = build_session(f"sigclass-{args.job}", master=args.master)
    result = known[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
