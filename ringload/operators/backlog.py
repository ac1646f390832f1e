"""Plan exports from a listing of the object store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringload.operators.layout import size_columns

# In the results folder, a dataset counts as exported once a sibling with this suffix exists.
MARKER_SUFFIX = "_exported_to_cass"


def export_backlog(listing_df: DataFrame, root: str) -> DataFrame:
    """Return the size and export status of each dataset folder directly under ``root``.

    ``changed_since`` is true if any file is newer than the dataset's marker. The dataset is derived
    from each object's path, so a single aggregation replaces a prefix join.

    Args:
        listing_df: ``object_path``, ``is_folder``, ``size_bytes`` and ``modified_at`` of every object.
    """
    prefix = root.rstrip("/") + "/"
    relative_path = F.substr("object_path", F.lit(len(prefix) + 1))
    first_segment = F.substring_index(relative_path, "/", 1)
    is_nested = relative_path.contains("/")
    is_marker = ~is_nested & first_segment.endswith(MARKER_SUFFIX)
    dataset_name = F.when(
        is_marker, F.left(first_segment, F.length(first_segment) - len(MARKER_SUFFIX))
    ).otherwise(first_segment)
    is_file = is_nested & ~F.col("is_folder")
    is_dataset = ~is_nested & ~is_marker & F.col("is_folder") & (first_segment != "")

    def max_modified_at(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("modified_at")))

    folders_df = (
        listing_df.filter(F.col("object_path").startswith(prefix))
        .groupBy(F.concat(F.lit(prefix), dataset_name).alias("dataset_path"))
        .agg(
            F.count_if(is_file).alias("file_count"),
            F.coalesce(F.sum(F.when(is_file, F.col("size_bytes"))), F.lit(0)).alias(
                "size_bytes"
            ),
            F.bool_or(is_marker).alias("exported"),
            F.coalesce(
                max_modified_at(is_file) > max_modified_at(is_marker), F.lit(False)
            ).alias("changed_since"),
            F.bool_or(is_dataset).alias("_dataset"),
        )
    )
    size_cols = [expr.alias(name) for name, expr in size_columns("size_bytes").items()]
    return folders_df.filter("_dataset").select(
        "dataset_path",
        "file_count",
        "size_bytes",
        *size_cols,
        "exported",
        "changed_since"
    )
