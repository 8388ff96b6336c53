"""Run the live pipeline: message stream to event log and running aggregates.

    python -m shipflow.live OUTPUT --servers HOST:PORT --topic TOPIC [--timeout SECONDS]
    python -m shipflow.live OUTPUT --messages DIR [--timeout SECONDS]

Messages come from a Kafka topic, or from a folder that holds ``shipment_messages.parquet``
and gets new files. Tables go to ``OUTPUT/tables``, checkpoints to ``OUTPUT/checkpoints``, so
a restart goes on where the last run stopped. The run ends after ``--timeout`` seconds, if
given, or with an error as soon as one of its queries fails.
"""

from __future__ import annotations

import argparse
import sys

from shipflow.session import configure_streaming
from shipflow.sources.sinks import kafka_source
from shipflow.sources.tables import read_message_stream
from shipflow.streaming.pipeline import run_bounded, start_pipeline


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shipflow.live", description="Run the live shipment pipeline.")
    parser.add_argument("output", help="shared folder for the tables and checkpoints")
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--topic", help="Kafka topic with the shipment events")
    parser.add_argument("--messages", help="folder with the table shipment_messages, instead of a topic")
    parser.add_argument("--timeout", type=float, help="stop after so many seconds")
    args = parser.parse_args(argv)
    if bool(args.messages) == bool(args.servers and args.topic):
        parser.error("give either --servers and --topic, or --messages")

    from pyspark.sql import SparkSession

    spark = configure_streaming(SparkSession.builder.appName("shipflow-live").getOrCreate())
    if args.messages:
        messages = read_message_stream(spark, args.messages)
    else:
        messages = kafka_source(spark, args.servers, args.topic)
    queries = start_pipeline(messages, f"{args.output}/tables", f"{args.output}/checkpoints", share_parse=True)
    run_bounded(queries, args.timeout, may_time_out=True)
    return 0


if __name__ == "__main__":
    sys.exit(main())
