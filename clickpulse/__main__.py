"""Command line: run a job over an archive folder, or start the live job.

    python -m clickpulse run window_counts --archive /data/archive --output /data/out/window_counts
    python -m clickpulse stream --brokers kafka:9092 --input-topic article-clicks \\
        --output-topic article-counts --work /shared/click-counts

``run`` writes the job's result as Parquet. ``stream`` runs the whole live job
(log, counts, rejected records, positions) until it is stopped.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from clickpulse.plans import demo, events, logs, messages, published, sends, streams

_MODULES = [events, messages, published, sends, logs, demo, streams]


def job_names() -> list[str]:
    """Every job that takes (spark, folder)."""
    names = []
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(sig.parameters)[:2] == ["spark", "folder"] \
                    and sig.return_annotation in ("DataFrame", DataFrame):
                names.append(name)
    return sorted(names)


def find_job(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if fn is not None and name in job_names():
            return fn
    raise SystemExit(f"unknown job {name!r}; jobs: {', '.join(job_names())}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run a job over an archive folder")
    run.add_argument("job")
    run.add_argument("--archive", required=True, help="folder of <table>.parquet")
    run.add_argument("--output", required=True, help="folder for the result (Parquet)")
    sub.add_parser("list", help="list the jobs")
    live = sub.add_parser("stream", help="start the live counting job on Kafka")
    live.add_argument("--brokers", required=True)
    live.add_argument("--input-topic", required=True)
    live.add_argument("--output-topic", required=True)
    live.add_argument("--work", required=True, help="shared folder for checkpoints and tables")
    live.add_argument("--by-partition", action="store_true",
                      help="keep one watermark per topic partition and follow the smallest")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = SparkSession.builder.appName(f"clickpulse-{args.command}").getOrCreate()
    if args.command == "run":
        find_job(args.job)(spark, args.archive).write.mode("errorifexists").parquet(args.output)
        return

    from clickpulse.sinks.kafka import publish_counts
    from clickpulse.sources.kafka import read_click_topic
    from clickpulse.streaming.whole import ClickJob, start_click_job

    job = ClickJob(args.work, by_partition=args.by_partition,
                   publish=lambda counts: publish_counts(counts, args.brokers, args.output_topic))
    start_click_job(read_click_topic(spark, args.brokers, args.input_topic), job).awaitTermination()


if __name__ == "__main__":
    main()
