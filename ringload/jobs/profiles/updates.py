"""Jobs that apply profile updates to a table and audit the resulting changes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.jobs.common import (
    PROFILE_VERSION_COLS,
    PROFILES,
    REPORT_TIME,
    input_dataset,
    resolve_output_dir,
    read_input,
)
from ringload.operators.expiry import live_cells
from ringload.operators.history import change_counts, find_stale_overwrites
from ringload.operators.layout import partitions_for_size
from ringload.operators.upsert import latest_by_key
from ringload.operators.validation import filter_loadable_rows
from ringload.plans.exports import append_export
from ringload.plans.series import append_by_day
from ringload.sources.listing import stored_bytes
from ringload.sources.table import KeyedTable

PROFILE_STATE = replace(PROFILES, name="profile_state")
EXPIRING_PROFILES = replace(PROFILES, ttl_seconds=25 * 86_400)

UPDATES_INPUT = "profile_updates"
# Columns that a partial update overwrites, in addition to the update timestamp.
UPDATED_COLUMNS = ("segment", "points")


def append_profile_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each day's updates using ten writers and return the table.

    Last write wins: a later export overwrites a user's entire row, even with nulls or an older update.
    """
    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), PROFILE_STATE)
    append_by_day(
        read_input(spark, data_dir, UPDATES_INPUT),
        UPDATES_INPUT,
        "export_day",
        table,
        order_by=PROFILE_VERSION_COLS,
    )
    return table.read()


def merge_profile_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the full profiles, upsert each day's updates, then compact and return the table.

    Updates contain a subset of the columns. The others keep their values, or stay null for new users. The full
    export is bucketed, so the merge shuffles only the updates.
    """
    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), PROFILES)
    profiles = input_dataset(spark, data_dir, "user_profiles")
    append_export(
        profiles,
        table,
        order_by=PROFILE_VERSION_COLS,
        buckets=partitions_for_size(stored_bytes(profiles.location)),
    )
    updates_df = read_input(spark, data_dir, UPDATES_INPUT)
    append_by_day(
        updates_df,
        UPDATES_INPUT,
        "export_day",
        table,
        store_day=False,
        writers=None,
        order_by=PROFILE_VERSION_COLS,
    )
    table.compact()
    return table.read()


def live_profile_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles as of the report time, applying a 25-day TTL to each cell.

    An update resets the TTL only for the columns it writes, so a row can stay live after ``display_name`` expires.
    """
    profiles_df = read_input(spark, data_dir, "user_profiles").select(
        "user_id", "updated_at", "display_name", "home_region", *UPDATED_COLUMNS
    )
    updates_df = read_input(spark, data_dir, UPDATES_INPUT).select(
        "user_id", "updated_at", *UPDATED_COLUMNS
    )
    writes = [filter_loadable_rows(df, PROFILES) for df in (profiles_df, updates_df)]
    return live_cells(writes, EXPIRING_PROFILES, "updated_at", REPORT_TIME)


def profile_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiles inserted, updated, nulled out or rewritten unchanged per export day."""
    profiles_df, updates_df = (
        filter_loadable_rows(read_input(spark, data_dir, name), PROFILES)
        for name in ("user_profiles", UPDATES_INPUT)
    )
    initial_df = latest_by_key(
        profiles_df, ["user_id"], PROFILE_VERSION_COLS, keep=UPDATED_COLUMNS
    )
    daily_updates_df = latest_by_key(
        updates_df,
        ["user_id", "export_day"],
        PROFILE_VERSION_COLS,
        keep=UPDATED_COLUMNS,
    )
    return change_counts(
        initial_df, daily_updates_df, ["user_id"], "export_day", UPDATED_COLUMNS
    )


def late_profile_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving updates that overwrote a user's newer row, along with the row they replaced."""
    updates_df = read_input(spark, data_dir, UPDATES_INPUT).filter(
        F.col("user_id").isNotNull()
    )
    overwrites_df = find_stale_overwrites(
        updates_df, ["user_id"], "export_day", "updated_at"
    )
    return overwrites_df.withColumnsRenamed(
        {"replaced_export": "replaced_day", "replaced_at": "replaced_updated_at"}
    )
