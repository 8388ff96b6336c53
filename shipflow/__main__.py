"""Run one ready job from the command line.

    python -m shipflow JOB DATA_DIR [--output PATH] [--show N]
    python -m shipflow publish_shipment_events DATA_DIR --kafka-servers HOST:PORT --topic TOPIC
    python -m shipflow --list

The result is written as Parquet to ``--output`` (replacing it), or its first
rows are printed. With ``--kafka-servers`` the shipment events go to a Kafka topic instead,
which needs Spark's Kafka connector. Spark settings come from ``spark-submit`` or the environment
as usual; set ``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shipflow.plans import clean_events, log_reports, message_reports, record_reports, stream_jobs, tables

MODULES = (clean_events, log_reports, message_reports, record_reports, stream_jobs, tables)


def _takes_spark_and_folder(fn) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    return [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
        p.default is not inspect.Parameter.empty for p in params[2:]
    )


def ready_jobs() -> dict:
    """Every job of the form ``job(spark, data_dir)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if _takes_spark_and_folder(fn):
                    found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shipflow", description="Run a shipflow job.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the shipment tables")
    parser.add_argument("--output", help="write the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    parser.add_argument("--kafka-servers", help="publish_shipment_events: publish to this Kafka cluster")
    parser.add_argument("--topic", default="shipment-events", help="Kafka topic to publish to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = ready_jobs()
    if args.list:
        for name, fn in jobs.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("give a job and a data folder, or --list")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    if args.kafka_servers and args.job != "publish_shipment_events":
        parser.error("only publish_shipment_events publishes to Kafka")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"shipflow-{args.job}").getOrCreate()
    if args.kafka_servers:
        record_reports.publish_to_kafka(spark, args.data_dir, args.kafka_servers, args.topic)
        return 0
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
