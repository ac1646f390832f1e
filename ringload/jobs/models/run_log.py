"""Jobs that analyze the training run log by configuration description and signature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.jobs.common import (
    KEYSPACE,
    SCORING_VERSION_COLS,
    input_dataset,
    resolve_output_dir,
    read_input,
)
from ringload.models.configs import (
    config_registry,
    describe_als_configs,
    redundant_runs,
    sign_als_configs,
    signature_collisions,
)
from ringload.operators.lookup import join_lookup_tables
from ringload.operators.validation import (
    ValidationResult,
    reject_reason,
    split_by_reason,
)
from ringload.plans.exports import append_export
from ringload.plans.spec import TableSpec
from ringload.sources.table import KeyedTable

# The description is part of the key so that configurations with colliding signatures do not overwrite each other.
MODEL_REGISTRY = TableSpec(KEYSPACE, "model_registry", ["signature"], ["description"])
RECS_BY_MODEL = TableSpec(
    KEYSPACE, "recs_by_model", ["signature", "user_id"], ["surface", "item_id"]
)

UNKNOWN_RUN = "unknown_run"
# Estimated in-memory size of a row holding a run ID and a signature of at most 11 characters.
_SIGNED_RUN_BYTES = 64


def describe_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's configuration as canonical JSON."""
    return describe_als_configs(read_input(spark, data_dir, "als_runs")).select(
        "run_id", "description"
    )


def sign_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's signature, the short identifier under which its model and results are stored."""
    return sign_als_configs(read_input(spark, data_dir, "als_runs")).select(
        "run_id", "signature"
    )


def colliding_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find configurations with colliding signatures, whose results would overwrite each other."""
    collisions_df = signature_collisions(read_input(spark, data_dir, "als_runs"))
    return collisions_df.select(
        "description", "signature", "run_count", "first_run_id", "config_count"
    )


def avoidable_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant runs whose configuration had already succeeded, along with the run they could have reused."""
    return redundant_runs(read_input(spark, data_dir, "als_runs"))


def export_model_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export one row per configuration, with its signature and its latest successful run."""
    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), MODEL_REGISTRY)
    source = input_dataset(spark, data_dir, "als_runs").transform(config_registry)
    append_export(source.loadable().one_row_per_key(), table, writers=None)
    return table.read().drop("first_run_id")


def export_recommendations_by_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export recommendations keyed by model signature so that multiple models can be served side by side."""

    def add_signature_and_validate(recs_df: DataFrame) -> ValidationResult:
        lookup_tables = {"run_id": sign_runs(spark, data_dir)}
        joined_df = join_lookup_tables(
            recs_df, lookup_tables, _SIGNED_RUN_BYTES
        ).select("signature", *recs_df.columns)
        unknown_run_reason = F.when(F.col("signature").isNull(), UNKNOWN_RUN)
        return split_by_reason(
            joined_df,
            unknown_run_reason.otherwise(
                reject_reason(joined_df.schema, RECS_BY_MODEL)
            ),
        )

    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), RECS_BY_MODEL)
    source = input_dataset(spark, data_dir, "user_recs").screen(
        add_signature_and_validate
    )
    append_export(source, table, writers=None, order_by=SCORING_VERSION_COLS)
    return table.read().select(*RECS_BY_MODEL.primary_key, "run_id", "score")
