"""Load a daily feed into one table as one export per day, in chronological order."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringload.functions.columns import column, columns
from ringload.operators.layout import (
    SESSION_WRITERS,
    repartition_for_writers,
    resolve_writer_count,
)
from ringload.operators.routing import is_rejected, with_reject_reason
from ringload.operators.upsert import INPUT_ROWS
from ringload.operators.validation import REJECT_REASON, ValidationResult
from ringload.plans.attempt import ExportAttempt
from ringload.plans.exports import ExportResult
from ringload.plans.winners import deduplicate_by_hash
from ringload.session import run_together
from ringload.sources.datasets import Dataset, scan_parquet
from ringload.sources.local import create_local_dataframe
from ringload.sources.names import rename_columns, stored_name
from ringload.sources.scratch import get_scratch_dir
from ringload.sources.storage import StagingDirectory, StoragePath
from ringload.sources.table import KeyedTable

_DAY, _REJECTED = "_landed_day", "_rejected"


def daily_export_name(feed_name: str, day: date | str) -> str:
    """Return the export name under which a table records one day of a feed."""
    return f"{feed_name} on {day}"


def append_by_day(
    feed: DataFrame,
    name: str,
    day: str,
    table: KeyedTable,
    *,
    store_day: bool = True,
    writers: int | None = SESSION_WRITERS,
    order_by: Sequence[str] = (),
) -> dict[date, ExportResult]:
    """Append the feed as one export per value of the date column ``day``, in ascending order.

    Days with a success marker are skipped without being read. The rest are validated, deduplicated per day and staged
    as date-partitioned Parquet in a single pass using all cores. The feed is therefore scanned once, and the limited
    writer tasks never wait on validation or deduplication. To resume after an interruption or load new days, call
    this again with the same ``name``.
    """
    prefix = daily_export_name(name, "")
    schema = StructType(
        [field for field in feed.schema if store_day or field.name != day]
    )
    with table.turn(), StagingDirectory(get_scratch_dir(table.spark)) as staging_dir:
        table.define(schema)
        completed_exports = (
            export
            for export in table.exports()
            if export.startswith(prefix) and table.is_exported(export)
        )
        results = {
            date.fromisoformat(export.removeprefix(prefix)): ExportResult()
            for export in completed_exports
        }
        pending_df = rename_columns(
            feed.filter(column(day).isNull() | ~column(day).isin(list(results))),
            stored_name,
        )
        dated_df = pending_df.select(
            *columns(map(stored_name, schema.names)),
            column(stored_name(day)).alias(_DAY),
        )
        deduped_df = deduplicate_by_hash(
            with_reject_reason(dated_df, table.stored_spec),
            table.stored_spec,
            order_by,
            within=[_DAY],
        )
        deduped_df = deduped_df.withColumn(_REJECTED, is_rejected(deduped_df))
        deduped_df.write.partitionBy(_DAY, _REJECTED).parquet(str(staging_dir.path))

        paths_by_date = dict(
            sorted(
                (_parse_partition_date(path.name, name), path)
                for path in staging_dir.path.children()
            )
        )
        load = partial(_load_day, schema=deduped_df.drop(_DAY).schema)
        datasets = [
            Dataset(
                daily_export_name(name, dt),
                partial(load, paths_by_date[dt]),
                reduced_from=schema,
            )
            for dt in paths_by_date
        ]
        results.update(
            zip(paths_by_date, _append_sequentially(datasets, table, writers))
        )
    return dict(sorted(results.items()))


def _load_day(folder: StoragePath, schema: StructType) -> ValidationResult:
    """Load one staged day. Rejected rows are in a separate partition, so the writers need not filter them out."""
    df = scan_parquet(folder.spark, folder, schema)
    accepted_df, rejected_df = (
        df.filter(F.col(_REJECTED) == flag).drop(_REJECTED) for flag in (False, True)
    )
    return ValidationResult(
        accepted_df.drop(REJECT_REASON), rejected_df.drop(INPUT_ROWS)
    )


def _append_sequentially(
    datasets: Sequence[Dataset], table: KeyedTable, writers: int | None
) -> list[ExportResult]:
    """Write one day at a time, while committing the previous day and planning the next and storing its rejects."""
    num_writers = (
        None if writers is None else resolve_writer_count(table.spark, writers)
    )
    batch_names = [table.new_batch_name(offset) for offset in range(len(datasets))]
    planned_writes: dict[int, tuple[ExportAttempt, Callable[[], None]]] = {}
    results = []

    def prepare(index: int) -> None:
        attempt = ExportAttempt(
            datasets[index], table, quarantine=True, name=batch_names[index]
        )
        df = (
            repartition_for_writers(attempt.rows, num_writers)
            if num_writers
            else attempt.rows
        )
        planned_writes[index] = attempt, attempt.planned_write(df)
        attempt.write_screened_rejects()

    def write(index: int) -> None:
        planned_writes[index][1]()

    def commit(index: int) -> None:
        results.append(
            ExportResult(planned_writes.pop(index)[0].commit(), writers=num_writers)
        )

    for write_index in range(-1, len(datasets) + 1):
        steps = enumerate((commit, write, prepare), write_index - 1)
        run_together(
            table.spark,
            *(
                partial(step, index)
                for index, step in steps
                if 0 <= index < len(datasets)
            ),
        )
    return results


def series_report(
    results: Mapping[date, ExportResult], name: str, day: str, table: KeyedTable
) -> DataFrame:
    """Return one row per day with its skipped flag and its accepted, quarantined and current row counts."""
    batches = table.exports()
    report_rows = [
        (dt, result.skipped, batches[daily_export_name(name, dt)].accepted_rows)
        for dt, result in results.items()
    ]
    report_df = create_local_dataframe(
        table.spark, report_rows, f"{day} date, skipped boolean, accepted_rows long"
    )
    count_sources = {
        "quarantined_rows": table.quarantine(),
        "current_rows": table.read(),
    }
    for count_col, df in count_sources.items():
        if df is None:
            report_df = report_df.withColumn(count_col, F.lit(0).cast("long"))
        else:
            report_df = report_df.join(
                df.groupBy(day).agg(F.count("*").alias(count_col)), day, "left"
            )
    return report_df.fillna(0, list(count_sources))


def _parse_partition_date(folder_name: str, feed_name: str) -> date:
    try:
        return date.fromisoformat(folder_name.partition("=")[2])
    except ValueError:
        raise ValueError(f"{feed_name} has rows without a day") from None
