"""Command-line entry point: ``python -m sluice <job> [options]`` (or through ``spark-submit``).

Jobs
----
create-table      create an empty warehouse table with a declared schema
ingest            stream a sensor topic (csv or json) into a readings table, quarantining rejects
ingest-once       the same into a table keyed by message id, each message landing once
ingest-database   stream a sensor topic into a database table keyed by message id, each message landing once
replicate-all     replicate every table of a change log into a table of its own
backfill          reload a whole sensor topic into a readings table in one batch run
current-state     maintain a user table from a change topic (streaming upserts and deletes)
replicate         apply a change topic to a user table in a database
retractions       print a change topic as retraction lines, optionally from a fixed start position
print             print a topic of JSON sensor messages or of students as lines
print-table       scan a database table and print its rows to text files
copy-table        copy a table between databases in parallel key ranges
replay            retry quarantined CSV sensor messages with a further time form
reconcile         compare a readings table with its topic, add lost readings and remove surplus copies
compact           merge the small files of a warehouse table, or drop superseded changes of a user table

A topic is a path of message files, or a source of a broker's connector, such as
``--source kafka --source-option subscribe=sensors``.  Passwords are read from
environment variables.  Every stream runs until the topic holds nothing new and records its position
in its checkpoint; run the same command again to continue.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import printing, replication, sensors, students, sync, upkeep, users
from sluice.sinks import tables
from sluice.sources import jdbc
from sluice.sources.topics import read_topic, stream_broker


def _pair(text: str) -> tuple[str, str]:
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name, value


def _add_topic(job: argparse.ArgumentParser) -> None:
    topic = job.add_mutually_exclusive_group(required=True)
    topic.add_argument("--topic", help="path of the topic's message files")
    topic.add_argument("--source", help="format of a broker's streaming source")
    job.add_argument("--source-option", type=_pair, action="append", default=[], metavar="NAME=VALUE")


def _topic(spark: SparkSession, args: argparse.Namespace) -> str | DataFrame:
    return args.topic or stream_broker(spark, args.source, dict(args.source_option))


def _add_database(job: argparse.ArgumentParser, role: str = "") -> None:
    job.add_argument(f"--{role}url", required=True, help="JDBC URL of the database")
    job.add_argument(f"--{role}table", required=True)
    job.add_argument(f"--{role}user")
    job.add_argument(f"--{role}password-env", metavar="VARIABLE", help="environment variable that holds the password")
    job.add_argument(f"--{role}jdbc-option", type=_pair, action="append", default=[], metavar="NAME=VALUE", help="such as driver=...")


def _properties(args: argparse.Namespace, role: str = "") -> dict[str, str]:
    user, variable = getattr(args, f"{role}user"), getattr(args, f"{role}password_env")
    login = ({"user": user} if user else {}) | ({"password": os.environ[variable]} if variable else {})
    return dict(getattr(args, f"{role}jdbc_option")) | login


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m sluice", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    jobs = p.add_subparsers(dest="job", required=True)

    c = jobs.add_parser("create-table")
    c.add_argument("path")
    c.add_argument("schema", help='DDL, for example "id INT, name STRING"')

    for name in ("ingest", "ingest-once"):
        j = jobs.add_parser(name)
        j.add_argument("--format", choices=["csv", "json"], default="csv")
        _add_topic(j)
        j.add_argument("--target", required=True)
        j.add_argument("--quarantine", required=True)
        j.add_argument("--checkpoint", required=True)
        j.add_argument("--max-files-per-trigger", type=int, default=1000)
        if name == "ingest":
            j.add_argument("--fail-fast", action="store_true")
            j.add_argument("--record-format", choices=["csv", "json"], help="load the target from text records")

    i = jobs.add_parser("ingest-database")
    i.add_argument("--format", choices=["csv", "json"], default="csv")
    _add_topic(i)
    _add_database(i)
    i.add_argument("--quarantine", required=True)
    i.add_argument("--checkpoint", required=True)

    u = jobs.add_parser("replicate")
    _add_topic(u)
    _add_database(u)
    u.add_argument("--applied", required=True, help="table for the last applied change of each user, created if missing")
    u.add_argument("--checkpoint", required=True)

    a = jobs.add_parser("replicate-all")
    _add_topic(a)
    a.add_argument("--root", required=True, help="folder that gets one table for each table in the change log")
    a.add_argument("--quarantine", required=True)
    a.add_argument("--checkpoint", required=True)

    b = jobs.add_parser("backfill")
    b.add_argument("--format", choices=["csv", "json"], default="csv")
    b.add_argument("--topic", required=True)
    b.add_argument("--target", required=True)
    b.add_argument("--quarantine", required=True)

    s = jobs.add_parser("current-state")
    _add_topic(s)
    s.add_argument("--target", required=True)
    s.add_argument("--checkpoint", required=True)

    r = jobs.add_parser("retractions")
    _add_topic(r)
    r.add_argument("--target", required=True)
    r.add_argument("--quarantine", required=True)
    r.add_argument("--checkpoint", required=True)
    r.add_argument("--start-seq", type=int, default=None)

    t = jobs.add_parser("print")
    t.add_argument("messages", choices=["sensors", "students"])
    _add_topic(t)
    t.add_argument("--target", required=True, help='existing table with the schema "msg_id BIGINT, line STRING"')
    t.add_argument("--quarantine", required=True)
    t.add_argument("--checkpoint", required=True)
    t.add_argument("--text", help="also write the lines of the whole table to this new folder of text files")

    for name in ("print-table", "copy-table"):
        d = jobs.add_parser(name)
        _add_database(d)
        d.add_argument("--schema", required=True, help='declared columns, for example "id INT, name STRING"')
        d.add_argument("--key", required=True, nargs="+",
                       help="number or date column that splits the read; with several, every part gets about as many rows")
        if name == "print-table":
            d.add_argument("--text", required=True, help="new folder for the text files")
        else:
            _add_database(d, "target-")

    q = jobs.add_parser("replay")
    q.add_argument("--quarantine", required=True)
    q.add_argument("--target", required=True, help="readings table keyed by msg_id")
    q.add_argument("--time-pattern", required=True, help='for example "MM/dd/yyyy HH:mm:ss"')

    e = jobs.add_parser("reconcile")
    e.add_argument("--format", choices=["csv", "json"], default="csv")
    e.add_argument("--topic", required=True)
    e.add_argument("--target", required=True)
    e.add_argument("--report", required=True, help="existing table that gets the readings whose number of copies was wrong")

    m = jobs.add_parser("compact")
    m.add_argument("path")
    m.add_argument("--superseded", action="store_true", help="keep only the newest change of each user")
    m.add_argument("--sort-by", nargs="*", help="key columns, if rows are looked up by key")
    return p


def _decoder(fmt: str):
    return sensors.decode_sensor_csv if fmt == "csv" else sensors.decode_sensor_json_readings


def _predicates(spark: SparkSession, args: argparse.Namespace) -> list[str] | None:
    if len(args.key) == 1:
        return None
    return jdbc.balanced_predicates(spark, args.url, args.table, args.key, spark.sparkContext.defaultParallelism, _properties(args))


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"sluice-{args.job}").getOrCreate()
    if args.job == "create-table":
        tables.create_table(spark, args.path, args.schema)
    elif args.job == "ingest":
        sensors.stream_readings(spark, _topic(spark, args), args.target, args.quarantine, args.checkpoint,
                                decoder=_decoder(args.format), stream=args.format, fail_fast=args.fail_fast,
                                max_files_per_trigger=args.max_files_per_trigger, record_format=args.record_format)
    elif args.job == "ingest-once":
        sensors.stream_readings_once(spark, _topic(spark, args), args.target, args.quarantine, args.checkpoint,
                                     decoder=_decoder(args.format), stream=args.format,
                                     max_files_per_trigger=args.max_files_per_trigger)
    elif args.job == "ingest-database":
        replication.stream_readings_to_table(spark, _topic(spark, args), args.url, args.table, args.quarantine, args.checkpoint,
                                             _properties(args), stream=args.format, decoder=_decoder(args.format))
    elif args.job == "replicate":
        replication.stream_user_state_to_table(spark, _topic(spark, args), args.url, args.table, args.applied, args.checkpoint,
                                               _properties(args))
    elif args.job == "replicate-all":
        sync.stream_all_tables(spark, _topic(spark, args), args.root, args.quarantine, args.checkpoint)
    elif args.job == "backfill":
        sensors.backfill_readings(spark, args.topic, args.target, args.quarantine, decoder=_decoder(args.format))
    elif args.job == "current-state":
        users.stream_current_state(spark, _topic(spark, args), args.target, args.checkpoint)
    elif args.job == "retractions":
        users.stream_retractions(spark, _topic(spark, args), args.target, args.quarantine, args.checkpoint,
                                 start_seq=args.start_seq)
    elif args.job == "print":
        decoder, lines = {"sensors": (sensors.decode_sensor_json, sensors.sensor_lines),
                          "students": (students.decode_students, students.student_lines)}[args.messages]
        printing.stream_lines_to(spark, _topic(spark, args), decoder, lines, args.target, args.quarantine, args.checkpoint)
        if args.text:
            printing.export_text(spark, args.target, args.text)
    elif args.job == "print-table":
        rows = jdbc.scan(spark, args.url, args.table, args.schema, args.key[0], properties=_properties(args),
                         predicates=_predicates(spark, args))
        printing.write_text(printing.table_lines(rows), args.text)
    elif args.job == "copy-table":
        replication.copy_table(spark, args.url, args.table, args.schema, args.key[0], args.target_url, args.target_table,
                               source_properties=_properties(args), target_properties=_properties(args, "target_"),
                               predicates=_predicates(spark, args))
    elif args.job == "replay":
        sensors.replay_quarantine(spark, args.quarantine, args.target, args.time_pattern)
    elif args.job == "reconcile":
        upkeep.reconcile_readings(spark, read_topic(spark, args.topic), args.target, args.report, _decoder(args.format))
    elif args.job == "compact" and args.superseded:
        users.drop_superseded(spark, args.path)
    elif args.job == "compact":
        tables.compact(spark, args.path, sort_by=args.sort_by)


if __name__ == "__main__":
    main()
