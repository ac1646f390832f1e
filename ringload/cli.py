"""The command line: export a Parquet dataset, read a table, or run one of the jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ringload.jobs.registry import discover_jobs
from ringload.operators.layout import DEFAULT_WRITERS, SESSION_WRITERS, WRITERS_SETTING
from ringload.plans.exports import append_export, bulk_export
from ringload.plans.spec import TableSpec
from ringload.session import build_session, configure_shuffle_partitions
from ringload.sources.cluster import HOSTS_SETTING, ClusterTable
from ringload.sources.datasets import Dataset, dataset_size, scan_parquet
from ringload.sources.delivery import BUFFER_SETTING, RATE_SETTING
from ringload.sources.partitions import read_partitions
from ringload.sources.table import KeyedTable


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ringload").setLevel(logging.INFO)
    spark = build_session(options.master)
    {"run": _run_job, "read": _read, "bulk": _export, "append": _export}[
        options.command
    ](spark, options)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    configure_shuffle_partitions(spark, dataset_size(spark, options.data_dir))
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    _write_or_show(
        (
            job(spark, options.data_dir, options.out_dir)
            if accepts_out_dir
            else job(spark, options.data_dir)
        ),
        options.result,
    )


def _read(spark: SparkSession, options: argparse.Namespace) -> None:
    table = KeyedTable.open(spark, options.warehouse, *options.table.split(".", 1))
    if options.keys:
        _write_or_show(
            read_partitions(table, scan_parquet(spark, options.keys), options.as_of),
            options.result,
        )
    else:
        _write_or_show(table.read(as_of=options.as_of), options.result)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    keyspace, _, table_name = options.table.partition(".")
    retention_args = (
        (options.ttl, options.gc_grace) if options.command == "bulk" else ()
    )
    spec = TableSpec(
        keyspace, table_name, options.partition_key, options.clustering, *retention_args
    )
    table = (ClusterTable.connect if options.cluster else KeyedTable)(
        spark, options.warehouse, spec
    )
    source = Dataset.parquet(spark, options.input)
    source = source.marked_in_place() if options.mark_input else source
    if source.location.exists():
        configure_shuffle_partitions(spark, dataset_size(spark, source.location))

    export_kwargs = {
        "order_by": options.order_by,
        "quarantine": not options.fail_on_rejects,
    }
    if options.command == "bulk":
        for conf_key, value in {
            RATE_SETTING: options.mbits_per_second,
            BUFFER_SETTING: options.buffer_mib,
        }.items():
            if value is not None:
                spark.conf.set(conf_key, str(value))
        result = bulk_export(
            source, table, ranges=options.ranges, verify=options.verify, **export_kwargs
        )
    else:
        writers = options.writers or SESSION_WRITERS
        result = append_export(
            source, table, writers=writers, buckets=options.buckets, **export_kwargs
        )
    if result.skipped:
        marker_paths = [
            str(marker)
            for marker in (table.marker(source.name), source.marker)
            if marker and marker.exists()
        ]
        print(f"skipped; to export it again, delete {' and '.join(marker_paths)}")
    else:
        print(
            f"accepted {result.accepted_rows} rows with {result.batch.stored_rows} distinct keys"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ringload", description=__doc__)
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs and what they do")

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "data_dir", help="the folder that holds <input name>.parquet"
    )
    run_parser.add_argument(
        "--out-dir",
        help="where the job keeps its tables; the same folder again skips finished work",
    )
    run_parser.add_argument(
        "--result",
        help="write the job's result to this new folder instead of showing its first rows",
    )

    read_parser = subparsers.add_parser(
        "read", help="read an exported table, or some of its partitions"
    )
    read_parser.add_argument("warehouse", help="the folder that holds the tables")
    read_parser.add_argument("table", help="keyspace.table")
    read_parser.add_argument(
        "--keys", help="a Parquet file or folder with the partition keys to look up"
    )
    read_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="apply the time to live as of this time, in UTC",
    )
    read_parser.add_argument(
        "--result",
        help="write the rows to this new folder instead of showing the first",
    )

    export_parser = argparse.ArgumentParser(add_help=False)
    export_parser.add_argument("input", help="a Parquet file or folder")
    export_parser.add_argument(
        "warehouse",
        help="the folder that holds the tables, or with --cluster their markers",
    )
    export_parser.add_argument("table", help="keyspace.table")
    export_parser.add_argument(
        "--partition-key", nargs="+", required=True, metavar="COLUMN"
    )
    export_parser.add_argument("--clustering", nargs="+", default=(), metavar="COLUMN")
    export_parser.add_argument(
        "--order-by",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="the greatest row of a key wins",
    )
    export_parser.add_argument(
        "--fail-on-rejects",
        action="store_true",
        help="fail whole instead of quarantining rows",
    )
    export_parser.add_argument(
        "--cluster",
        action="store_true",
        help=f"send the rows to the hosts in {HOSTS_SETTING}",
    )
    export_parser.add_argument(
        "--mark-input",
        action="store_true",
        help="also honour and leave a marker beside the input",
    )

    bulk_parser = subparsers.add_parser(
        "bulk",
        parents=[export_parser],
        help="export through sorted runs and a throttled delivery",
    )
    bulk_parser.add_argument("--ttl", type=int, metavar="SECONDS")
    bulk_parser.add_argument("--gc-grace", type=int, metavar="SECONDS")
    bulk_parser.add_argument(
        "--ranges",
        type=int,
        help="the number of runs; by default one per 256 MiB of input",
    )
    bulk_parser.add_argument(
        "--mbits-per-second", type=float, help="required, here or as a Spark setting"
    )
    bulk_parser.add_argument(
        "--buffer-mib", type=int, help="required, here or as a Spark setting"
    )
    bulk_parser.add_argument(
        "--verify",
        action="store_true",
        help="compare every delivered file with the staged one",
    )

    append_parser = subparsers.add_parser(
        "append",
        parents=[export_parser],
        help="upsert through a fixed number of writers",
    )
    append_parser.add_argument(
        "--writers",
        type=int,
        help=f"by default {WRITERS_SETTING}, or else {DEFAULT_WRITERS}",
    )
    append_parser.add_argument(
        "--buckets",
        type=int,
        help="store a large first export in so many buckets, for cheap merges",
    )
    return parser
