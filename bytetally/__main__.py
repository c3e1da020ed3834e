"""Command line for the usage-metering jobs.

    python -m bytetally load-users --batch B --store S
    python -m bytetally batch-hour --hour 2026-02-04T13:00:00+01:00 --archive A --historical H --store S
    python -m bytetally backfill --archive A --historical H --store S
    python -m bytetally speed-layer --messages M --storage D --checkpoints C --store S --users U
    python -m bytetally report hourly_all_metrics --tables T --out O

``--store`` is a folder of Parquet tables, or a JDBC URL; a database user and
password are read from the environment variables named by ``--db-user-env``
and ``--db-password-env`` and never printed. With ``--connections`` a user table in
a database is read over several connections, split by the hash of the user id.
``--users-table`` and the like name the store's tables. The session is the one
spark-submit provides.
"""

from __future__ import annotations

import argparse
import os
from dataclasses import fields

from bytetally.plans import batch_layer, decoding, hourly, publishing, reports
from bytetally.plans.speed_layer import SpeedLayerPaths, start_speed_layer
from bytetally.schemas import USER_SCHEMA
from bytetally.session import build_session
from bytetally.sinks.dimension import TableNames, load_users
from bytetally.sinks.store import JdbcStore, ParquetStore
from bytetally.sources.jdbc import JdbcConnection, KeyHashPartitioning
from bytetally.sources.messages import read_kafka_messages, read_message_files
from bytetally.streaming.runs import STATE_PARTITIONS, await_all

REPORTS = {
    name: getattr(module, name)
    for module in (hourly, reports, decoding)
    for name in dir(module)
    if not name.startswith("_") and not name.endswith("_sql") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
}


def _store(args):
    if args.store.startswith("jdbc:"):
        props = {}
        if args.db_user_env:
            props["user"] = os.environ[args.db_user_env]
        if args.db_password_env:
            props["password"] = os.environ[args.db_password_env]
        if args.db_driver:
            props["driver"] = args.db_driver
        split = KeyHashPartitioning("id", args.connections, args.key_hash) if args.connections > 1 else None
        return JdbcStore(JdbcConnection(args.store, props), users_partitioning=split)
    return ParquetStore(args.store)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="bytetally")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load-users", "batch-hour", "backfill", "speed-layer"):
        p = sub.add_parser(name)
        p.add_argument("--store", required=True)
        p.add_argument("--db-user-env")
        p.add_argument("--db-password-env")
        p.add_argument("--db-driver")
        p.add_argument("--connections", type=int, default=1, help="over which to read the user table of a database")
        p.add_argument("--key-hash", default="hashtext", help="the database's hash function for text")
        for field in fields(TableNames):
            p.add_argument(f"--{field.name.replace('_', '-')}-table", default=field.default)
        if name == "load-users":
            p.add_argument("--batch", required=True, help="Parquet table of users to load")
            p.add_argument("--rejects-table", default="user_rejects")
            continue
        p.add_argument("--users", help="Parquet user table; the store's user table by default")
        if name != "speed-layer":
            p.add_argument("--archive", required=True)
            p.add_argument("--historical", required=True)
        if name == "batch-hour":
            p.add_argument("--hour", required=True)
            p.add_argument("--replay-safe", action="store_true")
        if name == "speed-layer":
            p.add_argument("--messages", help="folder of message files")
            p.add_argument("--messages-glob", help="file name pattern of the message files")
            p.add_argument("--max-files-per-trigger", type=int)
            p.add_argument("--max-offsets-per-trigger", type=int)
            p.add_argument("--brokers")
            p.add_argument("--topic", default="usage-events")
            p.add_argument("--starting-offsets", default="latest")
            p.add_argument("--storage", required=True)
            p.add_argument("--checkpoints", required=True)
            p.add_argument("--quarantine", action="store_true")
            p.add_argument("--state-partitions", type=int, default=STATE_PARTITIONS,
                           help="fixed in the checkpoint at the first start")
    p = sub.add_parser("report")
    p.add_argument("name", choices=sorted(REPORTS) + ["archive_hour_scan", "archive_scan_all"])
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session(f"bytetally-{args.command}")
    if args.command == "report":
        job = REPORTS.get(args.name) or getattr(publishing, args.name)
        job(spark, args.tables).write.mode("overwrite").parquet(args.out)
        return
    store = _store(args)
    names = TableNames(**{field.name: getattr(args, f"{field.name}_table") for field in fields(TableNames)})
    if args.command == "load-users":
        load_users(spark, store, spark.read.schema(USER_SCHEMA).parquet(args.batch), args.rejects_table, names)
        return
    users = (spark.read.schema(USER_SCHEMA).parquet(args.users) if args.users
             else store.read_users(spark, names.users))
    if args.command == "batch-hour":
        batch_layer.run_hour(spark, args.hour, args.archive, args.historical, store, names,
                             users=users, replay_safe=args.replay_safe)
    elif args.command == "backfill":
        batch_layer.backfill(spark, args.archive, args.historical, store, names, users=users)
    else:
        if args.brokers:
            messages = read_kafka_messages(spark, args.brokers, args.topic, args.starting_offsets,
                                           max_offsets_per_trigger=args.max_offsets_per_trigger,
                                           min_partitions=spark.sparkContext.defaultParallelism)
        else:
            messages = read_message_files(spark, args.messages, args.messages_glob,
                                          args.max_files_per_trigger)
        paths = SpeedLayerPaths(args.storage, args.checkpoints)
        trigger = None if args.messages and not args.brokers else {"processingTime": "30 seconds"}
        await_all(start_speed_layer(spark, messages, users, store, paths, names, trigger,
                                    args.quarantine, args.state_partitions))


if __name__ == "__main__":
    main()
