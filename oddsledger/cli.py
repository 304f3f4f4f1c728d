"""Run jobs from a shell or a scheduler. Each command displays or saves its result."""

import argparse
import json
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from oddsledger.config import CREDENTIAL_ENV_VAR, USER_ENV_VAR, License, ReleaseConfig
from oddsledger.plans import (
    convert,
    export,
    manifests,
    publish,
    recovery,
    release_audits,
    releases,
    repair,
    reproduce,
)
from oddsledger.plans.reports import REPORTS
from oddsledger.schemas import PUBLISHED_TABLES
from oddsledger.session import get_spark
from oddsledger.sources.file_tree import list_tree
from oddsledger.sources.tables import Sources
from oddsledger.streaming.launch import STREAMS, launch_stream
from oddsledger.streaming.publishing import TradePublisher

EXIT_ISSUES_FOUND = 3

_ISSUE_FILTERS = {
    "audit": "status = 'FAIL'",
    "convert": "action = 'failed'",
    "status": "state IN ('staged', 'partial')",
    "recover": "state = 'partial'",
}

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame]


def _load_sources(spark: SparkSession, source: str) -> Sources:
    scheme, _, name = source.partition(":")
    if scheme == "jdbc":
        env_vars = {"user": USER_ENV_VAR, "password": CREDENTIAL_ENV_VAR}
        credentials = {
            key: os.environ[var] for key, var in env_vars.items() if var in os.environ
        }
        return Sources.from_database(spark, source, credentials)
    if scheme == "catalog":
        return Sources.from_catalog(spark, name)
    if scheme == "release":
        return Sources.from_release(spark, name)
    return Sources.from_folder(spark, source)


def _build_config(options: Options) -> ReleaseConfig:
    license_terms = License(attribution_text=options.attribution)
    return ReleaseConfig(
        venue=getattr(options, "venue", ReleaseConfig.venue), license=license_terms
    )


def _export(spark: SparkSession, options: Options) -> DataFrame:
    """Export the sources as monthly JSON lines."""
    args = _load_sources(spark, options.source), options.out, options.table
    format_options = {"plain": options.plain, "gzip": not options.uncompressed}
    return export.export_tables(
        spark, *args, options.resume, _build_config(options), **format_options
    )


def _convert(spark: SparkSession, options: Options) -> DataFrame:
    """Convert an export's pending months to Parquet, and exit with status 3 if any fails."""
    args = options.raw, options.out, options.table, options.month
    return convert.convert_tables(spark, *args, keep_going=True, plain=options.plain)


def _manifests(spark: SparkSession, options: Options) -> DataFrame:
    """Write a checksummed manifest to each month partition, and report the ids and totals."""
    result = manifests.write_manifests(
        spark,
        options.root,
        options.table,
        options.month,
        options.dry_run,
        _build_config(options),
    )
    return result.totals.orderBy(desc("period"), "table_name", "venue")


def _snapshot(spark: SparkSession, options: Options) -> DataFrame:
    """Report the content hash and totals of each release, optionally for one table or month."""
    tree = list_tree(spark, options.root, table=options.table, month=options.month)
    return manifests.release_snapshot(spark, tree)


def _publish(spark: SparkSession, options: Options) -> DataFrame:
    """Build a full release from the sources, or resume an interrupted one."""
    args = (
        _load_sources(spark, options.source),
        options.root,
        options.cutoff,
        _build_config(options),
    )
    return publish.publish_release(spark, *args, options.plain)


def _reproduce(spark: SparkSession, options: Options) -> DataFrame:
    """Publish the sources as a plain release, and run the standard analyses on its files."""
    args = (
        _load_sources(spark, options.source),
        options.root,
        options.cutoff,
        _build_config(options),
    )
    findings = reproduce.reproduce_dataset(spark, *args)
    print(f"release {findings.release_id}")
    return findings.summary()


def _cut(spark: SparkSession, options: Options) -> DataFrame:
    """Cut an immutable release from the trades stored by the publish_trades stream."""
    job = TradePublisher(spark, options.state, _build_config(options))
    if not job.trades.exists():
        raise FileNotFoundError(f"no stream has stored trades in {options.state}")
    return job.cut_release(options.root)


def _status(spark: SparkSession, options: Options) -> DataFrame:
    """List the state of each month, and exit with status 3 if any is staged or partial."""
    return recovery.get_month_states(spark, options.tables, options.table)


def _recover(spark: SparkSession, options: Options) -> DataFrame:
    """Commit data staged by interrupted runs, and exit with status 3 if a month remains partial."""
    return recovery.commit_staged(spark, options.tables, options.table)


def _list_untracked(spark: SparkSession, options: Options) -> DataFrame:
    """List folders not tracked by any manifest, including leftovers from interrupted runs or reruns."""
    return recovery.find_untracked_folders(spark, options.tables)


def _audit(spark: SparkSession, options: Options) -> DataFrame:
    """Run every check on each release, and exit with status 3 if any fails."""
    tree = list_tree(spark, options.root)
    results_df = release_audits.audit_release(
        spark, tree, config=_build_config(options)
    )
    if results_df.isEmpty():
        raise FileNotFoundError(f"there is no release under {options.root}")
    return results_df


def _repair(spark: SparkSession, options: Options) -> DataFrame:
    """Rebuild each release in a new folder, fixing bad JSON, wrong months and duplicate trades."""
    tree = list_tree(spark, options.root)
    return repair.repair_release(
        spark, tree, options.out, options.losses, _build_config(options)
    )


def _report(spark: SparkSession, options: Options) -> DataFrame:
    """Run one analysis or source audit."""
    return REPORTS[options.name](
        spark, _load_sources(spark, options.source), **dict(options.set)
    )


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run a Spark SQL query over the five tables of one release."""
    releases.register_views(spark, options.release)
    return spark.sql(options.query)


def _stream(spark: SparkSession, options: Options) -> DataFrame:
    """Run a streaming job until all available input is processed, or indefinitely with --every."""
    catalog = _load_sources(spark, options.catalog) if options.catalog else None
    job, query = launch_stream(
        spark, options.job, options.inbox, options.state, catalog, options.every
    )
    query.awaitTermination()
    return job.read()


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


_ARGUMENTS = {
    "source": {
        "help": "a folder of NAME.parquet, jdbc:URL, catalog:DATABASE or release:FOLDER"
    },
    "raw": {"help": "the folder of an export"},
    "out": {"help": "the folder to write the tables to"},
    "root": {"help": "the folder that holds one release per venue"},
    "release": {"help": "the folder of one venue's release"},
    "tables": {"help": "the folder of an export, or of one venue's release"},
    "name": {
        "choices": list(REPORTS),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "query": {"help": "the SQL text"},
    "job": {"choices": list(STREAMS), "metavar": "job", "help": "one of: %(choices)s"},
    "inbox": {
        "help": "the folder in which Parquet files land, in one folder per source table"
    },
    "state": {"help": "the folder of the job's tables and checkpoint"},
    "--catalog": {
        "metavar": "SOURCE",
        "help": "the source of markets, outcomes and identifiers",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "the time between batches, such as '1 minute'",
    },
    "--table": {"choices": list(PUBLISHED_TABLES), "help": "only this table"},
    "--month": {"metavar": "YYYY-MM", "help": "only this month"},
    "--resume": {"action": "store_true", "help": "skip the months that are complete"},
    "--plain": {
        "action": "store_true",
        "help": "write YYYY/MM folders even in a new release",
    },
    "--uncompressed": {"action": "store_true", "help": "write JSON lines without gzip"},
    "--losses": {
        "metavar": "FOLDER",
        "help": "where to list what could not be repaired",
    },
    "--dry-run": {"action": "store_true", "help": "write nothing"},
    "--cutoff": {"type": int, "help": "leave out facts after this unix time"},
    "--venue": {"default": ReleaseConfig.venue, "help": "the venue that records name"},
    "--attribution": {
        "default": License.attribution_text,
        "help": "the licence's credit line",
    },
    "--set": {
        "type": _parse_parameter,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the job, such as sma_window=7",
    },
}
_PROVENANCE_FLAGS = ["--venue", "--attribution"]
_COMMANDS: dict[str, tuple[Command, list[str]]] = {
    "export": (
        _export,
        [
            "source",
            "out",
            "--table",
            "--resume",
            "--plain",
            "--uncompressed",
            *_PROVENANCE_FLAGS,
        ],
    ),
    "convert": (_convert, ["raw", "out", "--table", "--month", "--plain"]),
    "manifests": (
        _manifests,
        ["root", "--table", "--month", "--dry-run", "--attribution"],
    ),
    "snapshot": (_snapshot, ["root", "--table", "--month"]),
    "publish": (
        _publish,
        ["source", "root", "--cutoff", "--plain", *_PROVENANCE_FLAGS],
    ),
    "reproduce": (_reproduce, ["source", "root", "--cutoff", *_PROVENANCE_FLAGS]),
    "status": (_status, ["tables", "--table"]),
    "recover": (_recover, ["tables", "--table"]),
    "uncovered": (_list_untracked, ["tables"]),
    "audit": (_audit, ["root", "--attribution"]),
    "repair": (_repair, ["root", "out", "--losses", "--attribution"]),
    "report": (_report, ["name", "source", "--set"]),
    "stream": (_stream, ["job", "inbox", "state", "--catalog", "--every"]),
    "cut": (_cut, ["state", "root", *_PROVENANCE_FLAGS]),
    "sql": (_sql, ["release", "query"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="oddsledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to show"
        )
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    result_df = options.run(SparkSession.getActiveSession() or get_spark(), options)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=70)
    issue_filter = _ISSUE_FILTERS.get(options.command)
    return (
        EXIT_ISSUES_FOUND
        if issue_filter and not result_df.filter(issue_filter).isEmpty()
        else 0
    )
