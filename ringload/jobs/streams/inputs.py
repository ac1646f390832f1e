"""Explicit schemas for the streaming inputs."""

from pyspark.sql import DataFrame, SparkSession

from ringload.jobs.common import input_path
from ringload.streaming.files import stream_parquet

INPUT_SCHEMAS = {
    "user_recs": """
        user_id bigint, surface string, item_id bigint, run_id bigint, score float, reasons array<string>,
        scored_at timestamp_ntz""",
    "item_ratings": "user_id bigint, item_id bigint, rating float, rated_at timestamp_ntz",
    "item_catalog": """
        edit_id bigint, sku string, locale string, item_id bigint, title string, tags array<string>,
        category_paths array<array<string>>, price decimal(10,2), listed boolean, released date, thumb binary,
        attrs map<string,string>, pack struct<width_mm: int, grams: int, wrap: string>, updated_at timestamp_ntz""",
    "profile_updates": "user_id bigint, export_day date, segment string, points int, updated_at timestamp_ntz",
    "feedback_messages": "msg_id bigint, sent_at timestamp_ntz, payload string",
    "als_runs": """
        run_id bigint, alpha double, reg_param double, factor_rank int, max_iter int, user_col string,
        item_col string, rating_col string, user_blocks int, item_blocks int, implicit_prefs boolean,
        random_init bigint, nonnegative boolean, run_state string, started_at timestamp_ntz""",
}


def stream_input(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    return stream_parquet(
        spark, input_path(data_dir, name), INPUT_SCHEMAS[name], batch_bytes
    )
