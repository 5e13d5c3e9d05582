"""Run the jobs that connect files, a Kafka topic, the fact store and a database.

    python -m pnlscope.operate publish /data/in/base_1.csv /data/in/whatif_1.csv --brokers host:9092 --topic pnl
    python -m pnlscope.operate ingest /data/ingest --brokers host:9092 --topic pnl --once
    python -m pnlscope.operate drilldown /data/ingest --url jdbc:postgresql://host/pnl --properties db.json

``--properties`` names a JSON file with the user, password and driver of the
database, so that none of them shows in a list of processes.  The Kafka
connector and the database driver have to be on Spark's class path.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from pnlscope.plans import jobs
from pnlscope.session import build_session
from pnlscope.sources import tables
from pnlscope.streaming import ingest, sources


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pnlscope.operate", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    command = parser.add_subparsers(dest="command", required=True)

    publish = command.add_parser("publish", help="send the lines of input files to the topic")
    publish.add_argument("files", nargs="+", help="files named base_* or whatif_*")
    load = command.add_parser("ingest", help="read the topic into the fact store and keep base totals")
    load.add_argument("root", help="folder of the store, its totals and checkpoints")
    load.add_argument("--once", action="store_true", help="stop after the records that are there now")
    load.add_argument("--batch", type=int, help="most records in a micro-batch")
    load.add_argument("--totals", default="base_aggr", help="database table of the totals, if --url is given")
    for part in (publish, load):
        part.add_argument("--brokers", required=True)
        part.add_argument("--topic", required=True)

    drill = command.add_parser("drilldown", help="answer the pending requests of a database table")
    drill.add_argument("root", help="folder of the store, as for ingest")
    drill.add_argument("--requests", default="drilldown_requests")
    drill.add_argument("--results", default="drilldown_results")
    for part, required in ((load, False), (drill, True)):
        part.add_argument("--url", required=required, help="JDBC address of the database")
        part.add_argument("--properties", help="JSON file with the properties of the connection")
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "publish":
        report = jobs.publish_job(spark, tables.read_input_files(spark, args.files), brokers=args.brokers, topic=args.topic)
        print(f"{report.published} messages published")
        return
    properties = {}
    if args.properties:
        with open(args.properties) as file:
            properties = json.load(file)
    paths = ingest.IngestPaths(args.root)
    if args.command == "ingest":
        records = sources.topic_stream(spark, args.brokers, args.topic, args.batch)
        totals = {"url": args.url, "table": args.totals, "properties": properties} if args.url else None
        (ingest.run_ingest if args.once else ingest.run_continuous)(spark, records, paths, jdbc=totals)
        return
    answered, rejected = jobs.drilldown_database(
        spark, ingest.read_store(spark, paths), args.url, args.requests, args.results, properties)
    print(f"{len(answered)} requests answered")
    for request_id, reason in sorted(rejected.items()):
        print(f"request {request_id} rejected: {reason}")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    run(build_session(f"pnlscope-{args.command}", master=args.master), args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
