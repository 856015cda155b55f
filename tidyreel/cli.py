"""Run the jobs and queries from a shell or a scheduler. A failed job exits with status 1."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tidyreel import commands
from tidyreel.operators.constraints import ConstraintError
from tidyreel.plans.integrity.transactions import TRANSACTION_SPECS
from tidyreel.plans.recovery.dumps import IncompleteDumpError
from tidyreel.plans.recovery.snapshots import (
    MIN_SIZE_BYTES,
    RETENTION_DAYS,
    BackupError,
)
from tidyreel.plans.registry import ParameterError, named_queries
from tidyreel.session import build_session
from tidyreel.sources.warehouse import MissingTableError
from tidyreel.streaming.jobs import STREAMS

_COMMANDS = {
    commands.import_customers: "input output --cities --record-lines",
    commands.load_csv: "input output --record-lines",
    commands.ingest_csv: "input output --record-lines --every",
    commands.transform: "warehouse --cities",
    commands.replay_rejects: "warehouse --cities",
    commands.merge_load: "staging output --cities",
    commands.open_accounts: "data output",
    commands.merge_changes: "changes warehouse",
    commands.renumber_customers: "changes warehouse",
    commands.renumber: "warehouse parents",
    commands.merge_films: "updates inserts warehouse",
    commands.post: "kind batch warehouse",
    commands.purge: "changes warehouse --returned-before",
    commands.export_dump: "data dump --normalized",
    commands.restore_dump: "dump output --normalized --file",
    commands.salvage_restore: "restored output",
    commands.backup: "data root --level --min-size-bytes --retention-days",
    commands.verify_backup: "data root",
    commands.restore_backup: "root output",
    commands.backup_log: "root",
    commands.recover: "data changes output --to --skip-mass-deletes",
    commands.stream: "stream arrivals data output --every",
    commands.publish_reports: "data output",
    commands.compact: "warehouse",
    commands.list_queries: "",
    commands.query: "data query --set --output",
    commands.sql: "data statement",
}

_ARGUMENTS = {
    "arrivals": {
        "help": "a folder with one subfolder of arriving Parquet files per table"
    },
    "batch": {"help": "a Parquet folder of transactions"},
    "changes": {"help": "a Parquet folder of customer changes"},
    "data": {"help": "a warehouse, or a folder that holds each table as NAME.parquet"},
    "dump": {
        "help": "a folder of exports, or one with a subfolder of dump files per table"
    },
    "input": {"help": "a folder of customer CSV files"},
    "inserts": {"help": "a Parquet folder of new films, each with a change_id"},
    "kind": {"choices": TRANSACTION_SPECS},
    "output": {"help": "the warehouse to publish to"},
    "parents": {"help": "the tables to renumber", "nargs": "+"},
    "query": {
        "help": "a name from list-queries",
        "choices": named_queries(),
        "metavar": "query",
    },
    "restored": {"help": "the warehouse that restore-dump published"},
    "root": {"help": "the folder of all snapshots and their log"},
    "staging": {"help": "a Parquet folder of staged rows"},
    "statement": {"help": "one Spark SQL statement"},
    "stream": {"choices": STREAMS},
    "updates": {"help": "a Parquet folder of film ids with the columns to change"},
    "warehouse": {"help": "the warehouse whose tables are read and changed"},
    "--cities": {"help": "a Parquet city lookup; default: the built-in one"},
    "--every": {
        "help": "keep running, and look for files at an interval such as '1 minute'"
    },
    "--file": {
        "help": "the table of a dump file that lies in no subfolder",
        "action": "append",
        "default": [],
        "nargs": 2,
        "metavar": ("NAME", "TABLE"),
    },
    "--level": {"help": "a label for the snapshot's name", "default": "daily"},
    "--min-size-bytes": {
        "help": "default: %(default)s",
        "type": int,
        "default": MIN_SIZE_BYTES,
    },
    "--normalized": {
        "help": "the dump has the fifteen normalized tables",
        "action": "store_true",
    },
    "--output": {"help": "the warehouse to publish to"},
    "--record-lines": {
        "help": "how many lines one record may span",
        "type": int,
        "default": 1,
    },
    "--retention-days": {
        "help": "default: %(default)s",
        "type": int,
        "default": RETENTION_DAYS,
    },
    "--returned-before": {
        "help": "the moment before which a rental must have ended to be deleted",
        "type": datetime.fromisoformat,
        "required": True,
    },
    "--set": {
        "help": "a parameter of the query, such as: --set as_of 2026-05-01",
        "action": "append",
        "default": [],
        "nargs": 2,
        "metavar": ("NAME", "VALUE"),
    },
    "--skip-mass-deletes": {
        "help": "leave out bursts of deletes",
        "action": "store_true",
    },
    "--to": {
        "help": "the last moment to replay; default: now",
        "type": datetime.fromisoformat,
    },
}

_HANDLED_ERRORS = (
    BackupError,
    ConstraintError,
    IncompleteDumpError,
    MissingTableError,
    ParameterError,
)

log = logging.getLogger("tidyreel")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = options.run(
            SparkSession.getActiveSession() or build_session(), options
        )
    except _HANDLED_ERRORS as error:
        log.error("%s", error)
        return 1
    if result_df is not None:
        result_df.show(options.show, truncate=False)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tidyreel", description=__doc__)
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
