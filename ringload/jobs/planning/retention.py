"""Jobs that report how the TTL and GC grace period affect recommendations."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ringload.jobs.common import (
    SCORING_VERSION_COLS,
    RECOMMENDATIONS,
    REPORT_TIME,
    WEEK_SECONDS,
    read_input,
)
from ringload.operators.expiry import expiry_schedule, live_rows
from ringload.operators.profiling import tombstones
from ringload.operators.validation import filter_loadable_rows


def live_recommendations(
    spark: SparkSession,
    data_dir: str,
    ttl_seconds: int = WEEK_SECONDS,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Return the recommendations still live at ``as_of``, with their remaining TTL. Rescoring resets the TTL."""
    spec = replace(RECOMMENDATIONS, ttl_seconds=ttl_seconds)
    recs_df = filter_loadable_rows(
        read_input(spark, data_dir, "user_recs"), spec
    ).select(*spec.primary_key, *SCORING_VERSION_COLS)
    live_df = live_rows(recs_df, spec, "scored_at", as_of, SCORING_VERSION_COLS)
    return live_df.select(*spec.primary_key, "score", "expires_at", "seconds_left")


def recommendation_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expiring recommendations and users left with none per day, assuming no rescoring."""
    recs_df = filter_loadable_rows(
        read_input(spark, data_dir, "user_recs"), RECOMMENDATIONS
    )
    return expiry_schedule(recs_df, RECOMMENDATIONS, "scored_at")


def recommendation_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tombstones one export would create per user. They slow reads until the GC grace period ends."""
    return tombstones(
        read_input(spark, data_dir, "user_recs"), RECOMMENDATIONS, SCORING_VERSION_COLS
    )
