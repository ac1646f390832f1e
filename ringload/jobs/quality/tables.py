"""Jobs that validate entire datasets against their target tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ringload.jobs.common import (
    KEYSPACE,
    PROFILES,
    RECOMMENDATIONS,
    RUNS,
    WEEK_SECONDS,
    input_dataset,
    resolve_output_dir,
    read_input,
)
from ringload.operators.profiling import find_duplicate_keys
from ringload.operators.validation import filter_loadable_rows, split_rejects
from ringload.plans.attempt import UnloadableRowsError
from ringload.plans.exports import append_export
from ringload.plans.spec import TableSpec
from ringload.session import run_together
from ringload.sources.local import create_local_dataframe
from ringload.sources.table import KeyedTable

# Tables that mirror the input of the same name, mapped to the columns they exclude.
MIRROR_TABLES = {
    TableSpec(
        KEYSPACE, "user_recs", ["user_id", "surface"], ["item_id"], WEEK_SECONDS, 3_600
    ): (),
    TableSpec(KEYSPACE, "item_catalog", ["sku"], ["locale"], ttl_seconds=0): ("pack",),
    TableSpec(KEYSPACE, "user_profiles", ["user_id"], gc_grace_seconds=10): (),
}
STRICT_EXPORTS = {
    "als_runs": RUNS,
    "user_profiles": PROFILES,
    "user_recs": RECOMMENDATIONS,
}


def define_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the empty mirror tables from their inputs' schemas and return their CQL statements."""
    warehouse = resolve_output_dir(spark, out_dir)
    schemas = {
        KeyedTable(spark, warehouse, spec): read_input(spark, data_dir, spec.name)
        .drop(*excluded_cols)
        .schema
        for spec, excluded_cols in MIRROR_TABLES.items()
    }
    for table, schema in schemas.items():
        table.check(schema)
    for table, schema in schemas.items():
        table.define(schema)
    definitions = [table.definition() for table in schemas]
    statements = [
        (table_def.spec.name, table_def.create_statement, table_def.insert_statement)
        for table_def in definitions
    ]
    return create_local_dataframe(
        spark,
        statements,
        "table_name string, create_statement string, insert_statement string",
    )


def export_clean_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each dataset only if all of its rows pass validation, and report the result per dataset.

    Uses strict validation, for consumers that cannot handle null strings or null lists.
    """
    warehouse = resolve_output_dir(spark, out_dir)

    def try_export(name: str, spec: TableSpec) -> tuple:
        table = KeyedTable(spark, warehouse, replace(spec, name=f"strict_{spec.name}"))
        source = input_dataset(spark, data_dir, name).screen(
            partial(split_rejects, spec=spec, strict=True)
        )
        try:
            append_export(source, table, writers=None, quarantine=False)
        except UnloadableRowsError as error:
            return (
                name,
                read_input(spark, data_dir, name).count(),
                sum(error.counts.values()),
                False,
                0,
            )
        return (
            name,
            table.exports()[source.name].accepted_rows,
            0,
            True,
            table.read().count(),
        )

    results = run_together(
        spark,
        *(partial(try_export, name, spec) for name, spec in STRICT_EXPORTS.items()),
    )
    schema = "dataset string, input_rows long, bad_rows long, exported boolean, table_rows long"
    return create_local_dataframe(spark, results, schema)


def overwritten_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate recommendation keys, flagging those where tied timestamps make the latest row ambiguous."""
    recs = filter_loadable_rows(
        read_input(spark, data_dir, "user_recs"), RECOMMENDATIONS
    )
    return find_duplicate_keys(recs, RECOMMENDATIONS, "scored_at")
