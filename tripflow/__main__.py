"""Command-line runner: ``python -m tripflow JOB TABLES OUTPUT`` (or this file under spark-submit).

Runs one job over the folder of landed tables and writes its result as
Parquet to OUTPUT (replacing it). ``--list`` prints the job names. The job
``quality_report`` and ``checked_publish`` exit with 1 after writing when an error-level check fails.

``python -m tripflow load SERVICE LANDED MASTER FIRST [LAST]`` loads landed monthly
files into a master table, and ``python -m tripflow sessions TOPIC SINK`` runs the
streaming session job.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripflow.operators.checks import QualityError, enforce
from tripflow.plans import jobs as plan_jobs
from tripflow.plans.ingest import backfill, load_month
from tripflow.session import configure
from tripflow.streaming import jobs as message_jobs
from tripflow.streaming.sink import compact
from tripflow.streaming.stream import SESSION_KEYS, SESSION_SCHEMA, Topic, close_open_sessions, run_until_drained, start_session_stream


def available() -> dict:
    found = {}
    for module in (plan_jobs, message_jobs):
        for name in dir(module):
            if name.endswith("_job"):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def load(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="tripflow load", description="Load landed monthly files into a master table.")
    parser.add_argument("service", choices=["green", "yellow"])
    parser.add_argument("landed", help="folder holding the landed CSV files")
    parser.add_argument("master", help="Parquet folder of the master table")
    parser.add_argument("first", help="month to load, yyyy-MM; a malformed line in it fails the load")
    parser.add_argument("last", nargs="?", help="load all months up to this one, leaving out those with a malformed line")
    parser.add_argument("--profile", choices=["float", "decimal"], default="float")
    a = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName("tripflow-load").getOrCreate())
    if a.last:
        added = backfill(spark, a.landed, a.service, a.first, a.last, a.master, a.profile)
    else:
        added = load_month(spark, a.landed, a.service, a.first, a.master, a.profile)
    print(f"{added} rows added to {a.master}")
    return 0


def stream_sessions(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="tripflow sessions", description="Run the streaming session job.")
    parser.add_argument("topic", help="folder of message files or, with --servers, a Kafka topic")
    parser.add_argument("sink", help="folder for the tables sessions and quarantine, and the checkpoint to resume from")
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--follow", action="store_true", help="keep waiting for messages instead of ending after those at hand")
    a = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName("tripflow-sessions").getOrCreate())
    topic = Topic(kafka={"kafka.bootstrap.servers": a.servers, "subscribe": a.topic}) if a.servers else Topic(path=a.topic)
    queries = start_session_stream(spark, topic, f"{a.sink}/sessions", f"{a.sink}/quarantine", f"{a.sink}/checkpoint", available_now=not a.follow)
    if a.follow:
        spark.streams.awaitAnyTermination()
    else:
        run_until_drained(queries)
        close_open_sessions(spark, f"{a.sink}/sessions", f"{a.sink}/checkpoint")
        compact(spark, f"{a.sink}/sessions", SESSION_KEYS, SESSION_SCHEMA)
    return 0


COMMANDS = {"load": load, "sessions": stream_sessions}


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in COMMANDS:
        return COMMANDS[argv[0]](argv[1:])
    jobs = available()
    parser = argparse.ArgumentParser(prog="tripflow", description="Run a tripflow job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding the landed Parquet tables")
    parser.add_argument("output", nargs="?", help="Parquet folder to write the result to")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = configure(SparkSession.builder.appName(f"tripflow-{args.job}").getOrCreate())
    jobs[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    if args.job == "quality_report":
        try:
            enforce(spark.read.parquet(args.output))
        except QualityError as failed:
            print(failed, file=sys.stderr)
            return 1
    if args.job == "checked_publish":
        failed = [r.object_name for r in spark.read.parquet(args.output).where("errors > 0").collect()]
        if failed:
            print(f"error-level checks failed: {', '.join(sorted(failed))}", file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
