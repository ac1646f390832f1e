"""Jobs on bulk-exported tables: key lookups, TTL expiry across weekly refreshes, and audited deliveries."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.functions.times import (
    MICROS_PER_SECOND,
    to_epoch_seconds,
    from_epoch_micros,
)
from ringload.functions.tokens import RANGE_ID, TOKEN, token_range, with_token
from ringload.jobs.common import (
    SCORING_VERSION_COLS,
    RATINGS,
    RECOMMENDATIONS,
    WEEK_SECONDS,
    get_delivery_throttle,
    input_dataset,
    resolve_output_dir,
    read_input,
)
from ringload.plans.exports import bulk_export
from ringload.session import run_together
from ringload.sources.delivery import Throttle
from ringload.sources.partitions import read_partitions
from ringload.sources.receipts import read_receipts
from ringload.sources.table import WRITTEN_AT_COL, KeyedTable

REFRESHED_RECS = replace(
    RECOMMENDATIONS,
    name="refreshed_recs",
    ttl_seconds=2 * WEEK_SECONDS,
    gc_grace_seconds=None,
)
RANGED_RECS = replace(RECOMMENDATIONS, name="ranged_recs")
# Write timestamps assigned to the weekly exports, in UTC.
REFRESH_TIMES = tuple(datetime(2025, 3, day) for day in (8, 15, 22, 29))
AUDITED_DELIVERY_THROTTLE = Throttle(mbits_per_second=200, buffer_bytes=64 * 2**20)


def look_up_updated_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, ranges: int = 16
) -> DataFrame:
    """Export recommendations, then look them up for all users with profile updates and for the three most updated.

    Each lookup scans only its users' token ranges. A user with no stored rows yields one row with ``found`` false.
    """
    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), RANGED_RECS)
    source = input_dataset(spark, data_dir, "user_recs")
    bulk_export(
        source,
        table,
        get_delivery_throttle(spark),
        order_by=SCORING_VERSION_COLS,
        ranges=ranges,
    )
    update_counts_df = (
        read_input(spark, data_dir, "profile_updates")
        .dropna(subset="user_id")
        .groupBy("user_id")
        .count()
    )

    def look_up_users(request_name: str, users_df: DataFrame) -> DataFrame:
        stored_df = read_partitions(table, users_df)
        missing_df = users_df.select("user_id").join(
            stored_df.select("user_id").distinct(), "user_id", "anti"
        )
        return stored_df.unionByName(
            with_token(missing_df, ["user_id"]), allowMissingColumns=True
        ).select(
            F.lit(request_name).alias("request_name"),
            *RANGED_RECS.primary_key,
            token_range(F.col(TOKEN), ranges).alias(RANGE_ID),
            F.col("item_id").isNotNull().alias("found"),
            "run_id",
            "score",
        )

    top_users_df = update_counts_df.orderBy(F.desc("count"), "user_id").limit(3)
    all_user_recs_df, top_user_recs_df = run_together(
        spark,
        partial(look_up_users, "many", update_counts_df),
        partial(look_up_users, "few", top_users_df),
    )
    return all_user_recs_df.union(top_user_recs_df)


def refresh_recommendations_weekly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh_times: Sequence[datetime] = REFRESH_TIMES,
) -> DataFrame:
    """Bulk-export each week's scores to a table with a two-week TTL, and read a snapshot after each export.

    Rewriting a key resets its TTL; all other rows expire two weeks after their export. The last export also
    includes rows whose ``scored_at`` is null or later than its refresh time.
    """

    def filter_to_week(recs_df: DataFrame, week_index: int) -> DataFrame:
        def is_scored_before(cutoff: datetime) -> Column:
            cutoff_micros = F.lit(to_epoch_seconds(cutoff) * MICROS_PER_SECOND)
            return F.col("scored_at") < from_epoch_micros(
                cutoff_micros, recs_df.schema["scored_at"].dataType
            )

        remaining_df = (
            recs_df.filter(
                ~is_scored_before(refresh_times[week_index - 1])
                | F.col("scored_at").isNull()
            )
            if week_index
            else recs_df
        )
        return (
            remaining_df.filter(is_scored_before(refresh_times[week_index]))
            if week_index < len(refresh_times) - 1
            else remaining_df
        )

    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), REFRESHED_RECS)
    recs = input_dataset(spark, data_dir, "user_recs")
    snapshots = []
    for week_index, refresh_time in enumerate(refresh_times):
        source = replace(recs, name=f"{recs.name} until {refresh_time}").transform(
            partial(filter_to_week, week_index=week_index), str(refresh_times)
        )
        bulk_export(
            source,
            table,
            get_delivery_throttle(spark),
            order_by=SCORING_VERSION_COLS,
            written_at=refresh_time,
        )
        live_df = table.read(as_of=refresh_time, write_times=True)
        written_day = F.col(WRITTEN_AT_COL).cast("date").alias("written_day")
        snapshots.append(
            live_df.select(
                F.lit(refresh_time.date()).alias("read_day"),
                *table.spec.primary_key,
                "score",
                written_day,
            )
        )
    return reduce(DataFrame.union, snapshots)


def deliver_rating_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    staging_dir: str | None = None,
    ranges: int = 500,
) -> DataFrame:
    """Bulk-export ratings as verified sorted runs, and return each run's receipt, row count and token bounds.

    The staging and output directories can be on any file system Spark supports. Files are copied byte for byte.
    """
    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), RATINGS)
    source = input_dataset(spark, data_dir, "item_ratings")
    bulk_export(
        source,
        table,
        AUDITED_DELIVERY_THROTTLE,
        ranges=ranges,
        verify=True,
        staging=staging_dir,
    )
    batch = table.exports()[source.name]
    grouped_by_range = table.scan([batch], [TOKEN]).groupBy(
        token_range(F.col(TOKEN), batch.ranges).alias(RANGE_ID)
    )
    token_bounds = F.min(TOKEN).alias("min_token"), F.max(TOKEN).alias("max_token")
    range_stats_df = grouped_by_range.agg(
        F.count("*").alias("row_count"), *token_bounds
    )
    return range_stats_df.join(read_receipts(table.path, batch), RANGE_ID, "full")
