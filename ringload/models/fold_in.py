"""ALS fold-in: compute user factors from fixed item factors in one half-step, without retraining."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringload.models.training import ITEM, RATING, USER
from ringload.operators.lookup import join_lookup_tables

_ROW_BYTES = 64


def fold_in(
    known_ratings: DataFrame,
    new_ratings: DataFrame,
    items: DataFrame,
    rank: int,
    reg_param: float,
) -> DataFrame:
    """Return ``user_id``, ``rating_count`` and ``factors`` for each user with a new rating of an item in ``items``.

    The factors solve the explicit ALS least-squares problem over all of the user's known and new ratings of these
    items, regularized by ``reg_param`` times the rating count. User-item pairs must be unique. The normal equations
    are sums that are partially aggregated before the shuffle, so no task has to hold all of a user's ratings.
    """
    ratings = known_ratings.select(USER, ITEM, RATING, F.lit(False).alias("_new"))
    ratings = ratings.union(new_ratings.select(USER, ITEM, RATING, F.lit(True)))
    active_users = new_ratings.select(USER, F.lit(True).alias("_active")).distinct()
    joined = join_lookup_tables(
        ratings,
        {USER: active_users, ITEM: items.select(ITEM, "factors")},
        _ROW_BYTES + 4 * rank,
    ).dropna()
    rows, columns = np.triu_indices(rank)
    gram_sql = ", ".join(
        f"sum(double(factors[{row}]) * factors[{column}])"
        for row, column in zip(rows, columns)
    )
    rhs_sql = ", ".join(
        f"sum(double({RATING}) * factors[{row}])" for row in range(rank)
    )
    normal_equations = joined.groupBy(USER).agg(
        F.bool_or("_new").alias("_new"),
        F.count("*").alias("rating_count"),
        F.expr(f"array({gram_sql}, {rhs_sql})").alias("_sums"),
    )

    def solve(sums: pa.Array, counts: pa.Array) -> pa.Array:
        upper_triangle, rhs = np.split(
            sums.flatten().to_numpy().reshape(len(sums), -1), [len(rows)], axis=1
        )
        lhs = np.empty((len(sums), rank, rank))
        lhs[:, rows, columns] = lhs[:, columns, rows] = upper_triangle
        lhs += reg_param * counts.to_numpy()[:, None, None] * np.eye(rank)
        vectors = np.linalg.solve(lhs, rhs[:, :, None]).astype(np.float32)
        return pa.ListArray.from_arrays(
            np.arange(0, vectors.size + 1, rank, dtype=np.int32), vectors.ravel()
        )

    factors = F.arrow_udf(solve, "array<float>")("_sums", "rating_count")
    return normal_equations.filter("_new").select(
        USER, "rating_count", factors.alias("factors")
    )
