"""Jobs that compute row placement on the token ring."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ringload.functions.keys import MAX_KEY_BYTES, key_bytes
from ringload.functions.tokens import RANGE_ID, TOKEN, token_range, with_token
from ringload.jobs.common import RECOMMENDATIONS, resolve_output_dir, read_input
from ringload.operators.estimates import balanced_splits
from ringload.operators.ring import OWNER, REPLICAS, Ring, node_load
from ringload.operators.sampling import sample_partitions
from ringload.operators.validation import filter_loadable_rows
from ringload.session import run_together
from ringload.sources.outputs import write_once

# An example column for each partition key type, grouped by input dataset.
KEY_SOURCES = {
    "profile_updates": {"int": "points"},
    "item_ratings": {"float": "rating"},
    "als_runs": {"double": "reg_param"},
    "item_catalog": {
        "bigint": "item_id",
        "text": "sku",
        "blob": "thumb",
        "boolean": "listed",
        "date": "released",
        "timestamp": "updated_at",
    },
}
# Inputs sampled for a trial load, mapped to the names of their row count columns.
SAMPLED_INPUTS = {
    "user_profiles": "profile_rows",
    "user_recs": "rec_rows",
    "item_ratings": "rating_rows",
}


def tokens_by_key_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serialized bytes and token of each distinct valid key per type, as test vectors for clients."""

    def serialize_keys(input_name: str, cols_by_type: dict[str, str]) -> DataFrame:
        df = read_input(spark, data_dir, input_name)
        for col_name in cols_by_type.values():
            if isinstance(df.schema[col_name].dataType, (FloatType, DoubleType)):
                df = df.withColumn(
                    col_name, F.when(~F.isnan(col_name), F.col(col_name))
                )
        keys_df = df.select(
            *(
                key_bytes(df.schema, [col_name]).alias(key_type)
                for key_type, col_name in cols_by_type.items()
            )
        )
        return keys_df.unpivot([], list(cols_by_type), "key_type", "key")

    keys_df = reduce(
        DataFrame.unionByName,
        (
            serialize_keys(name, cols_by_type)
            for name, cols_by_type in KEY_SOURCES.items()
        ),
    )
    valid_keys_df = keys_df.filter(
        F.octet_length("key").between(1, MAX_KEY_BYTES)
    ).distinct()
    return with_token(valid_keys_df, ["key"]).select(
        "key_type", F.lower(F.hex("key")).alias("key_hex"), TOKEN
    )


def session_token_ranges(
    spark: SparkSession, data_dir: str, ranges: int = 12
) -> DataFrame:
    """Compute each session's token and token range from its session key. Both are null for invalid keys."""
    sessions_df = with_token(
        read_input(spark, data_dir, "session_blobs"), ["session_key"]
    )
    return sessions_df.select(
        "blob_id", TOKEN, token_range(F.col(TOKEN), ranges).alias(RANGE_ID)
    )


def route_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write recommendations partitioned by owner node, and return each user's three replicas."""
    ring = Ring(read_input(spark, data_dir, "ring_tokens"))
    recs_df = read_input(spark, data_dir, "user_recs").filter(
        F.col("user_id").isNotNull()
    )
    routed_df = ring.route(with_token(recs_df, ["user_id"])).drop(REPLICAS)
    # Rebalance to write a few large files per node and to split partitions skewed by a hot user.
    write_once(
        routed_df.hint("rebalance", OWNER),
        resolve_output_dir(spark, out_dir) / "by_node",
        OWNER,
    )
    user_counts_df = recs_df.groupBy("user_id").agg(F.count("*").alias("input_rows"))
    return ring.route(with_token(user_counts_df, ["user_id"])).select(
        "user_id", TOKEN, OWNER, REPLICAS, "input_rows"
    )


def recommendation_node_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recommendations each node would receive, as owner and as one of three replicas."""
    recs_df = filter_loadable_rows(
        read_input(spark, data_dir, "user_recs"), RECOMMENDATIONS
    )
    return node_load(
        recs_df, RECOMMENDATIONS, Ring(read_input(spark, data_dir, "ring_tokens"))
    )


def balanced_recommendation_splits(
    spark: SparkSession, data_dir: str, num_runs: int = 16
) -> DataFrame:
    """Compute split tokens that divide recommendations into sorted runs of similar size, never splitting a user."""
    return balanced_splits(
        with_token(read_input(spark, data_dir, "user_recs"), ["user_id"]), num_runs
    )


def export_user_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, one_in_n: int = 8
) -> DataFrame:
    """Write all rows for a 1-in-N sample of users from three inputs for a trial load, and count them per user."""
    sample_dir = resolve_output_dir(spark, out_dir) / "sample"

    def write_sample(input_name: str) -> DataFrame:
        sample_df = sample_partitions(
            read_input(spark, data_dir, input_name), ["user_id"], one_in_n
        )
        return write_once(sample_df, sample_dir / input_name).select(
            "user_id", F.lit(input_name).alias("input")
        )

    samples_df = reduce(
        DataFrame.unionByName,
        run_together(spark, *(partial(write_sample, name) for name in SAMPLED_INPUTS)),
    )
    count_exprs = [
        F.count_if(F.col("input") == name).alias(count_col)
        for name, count_col in SAMPLED_INPUTS.items()
    ]
    user_counts_df = with_token(
        samples_df.groupBy("user_id").agg(*count_exprs), ["user_id"]
    )
    return user_counts_df.select("user_id", TOKEN, *SAMPLED_INPUTS.values())
