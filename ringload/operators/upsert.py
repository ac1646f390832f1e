"""Deduplicate and merge writes that share a primary key.

Conflicts are resolved by aggregation, so each task pre-aggregates its rows before the shuffle and even a hot
key with a third of all rows causes no skew. Comparisons follow Spark's ordering: nulls lowest, NaN highest,
strings by their UTF-8 bytes, arrays element by element.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from ringload.functions.columns import column, columns
from ringload.operators.conform import truncate_timestamps
from ringload.operators.validation import filter_loadable_rows
from ringload.plans.spec import TableSpec

INPUT_ROWS = "_input_rows"

_EXPORT = "_export"


def latest_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    *,
    keep: Sequence[str] | None = None,
    count_rows: bool = False,
) -> DataFrame:
    """Return the greatest row per key by ``order_by``, breaking ties on the other columns in schema order.

    The result is independent of input order and duplicate rows.

    Args:
        keep: the non-key columns to return. Columns that come after them in the sort order are not read.
        count_rows: add an ``_input_rows`` column with the number of input rows for each key.
    """
    output_fields = [
        field for field in rows.schema if keep is None or field.name in (*key, *keep)
    ]
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *rows.columns]) if name not in key
    ]
    while sort_cols and keep is not None and sort_cols[-1] not in keep:
        sort_cols.pop()
    aggregates = [F.count("*").alias(INPUT_ROWS)]
    if sort_cols:
        aggregates.append(
            F.max(comparable_row(rows.schema, sort_cols)).alias("_winner")
        )
    latest_df = rows.groupBy(*columns(key)).agg(*aggregates)
    output_cols = [
        column(field.name) if field.name in key else _extract_field("_winner", field)
        for field in output_fields
    ]
    return latest_df.select(*output_cols, *([INPUT_ROWS] if count_rows else []))


def simulate_export(
    rows: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str] = (),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows an export would store in an empty table; with ``keep``, only the key and those columns."""
    loadable_df = truncate_timestamps(
        filter_loadable_rows(rows, spec), spec.primary_key
    )
    latest_df = latest_by_key(
        loadable_df, spec.primary_key, [*spec.version_by, *order_by], keep=keep
    )
    return truncate_timestamps(
        latest_df,
        [
            name
            for name in latest_df.columns
            if name not in (*spec.primary_key, *spec.version_by)
        ],
    )


def merge_exports(
    exports: Sequence[DataFrame], key: Sequence[str], version_by: Sequence[str] = ()
) -> DataFrame:
    """Upsert the exports in order and return the result. Each has one row per key and its own set of columns.

    An export overwrites the columns it contains, even with nulls, and leaves the others unchanged. With
    ``version_by``, the highest version takes precedence instead of the latest export, so export order and
    duplicate keys no longer matter.
    """
    union_df = _union_exports(exports)
    fields = [field for field in union_df.schema if field.name != _EXPORT]
    exports_by_column = {
        field.name: _exports_with_column(exports, field.name)
        for field in fields
        if field.name not in key
    }
    if version_by:
        return _merge_versions(union_df, key, version_by, exports_by_column).select(
            *columns(field.name for field in fields)
        )
    # Use one aggregate per column so Spark can prune unused columns from the scan and the shuffle.
    latest_values = (
        F.max_by(
            column(name), F.when(F.col(_EXPORT).isin(*export_ids), F.col(_EXPORT))
        ).alias(name)
        for name, export_ids in exports_by_column.items()
    )
    return (
        union_df.groupBy(*columns(key))
        .agg(F.count("*"), *latest_values)
        .select(*columns(field.name for field in fields))
    )


def overlay_exports(
    base_df: DataFrame,
    deltas: Sequence[DataFrame],
    key: Sequence[str],
    version_by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Upsert later exports into a large base export, like :func:`merge_exports` but without shuffling the base.

    The deltas are merged first and then joined to the base. If the base is bucketed by the key, they are repartitioned
    into the same number of ``buckets``. Otherwise they are broadcast, so the caller must have checked their size, and
    the base's key columns are scanned a second time to identify new keys.
    """
    exports = [base_df, *deltas]
    union_df = _union_exports(exports)
    col_names = [name for name in union_df.columns if name != _EXPORT]
    exports_by_column = {
        name: _exports_with_column(exports, name)
        for name in col_names
        if name not in key
    }
    candidates = _build_merge_candidates(union_df.schema, version_by, exports_by_column)
    existing_cols = (
        candidate.alias(f"_held_{i}") for i, (candidate, _) in enumerate(candidates)
    )
    update_aggs = (
        F.max(candidate).alias(f"_offered_{i}")
        for i, (candidate, _) in enumerate(candidates)
    )
    key_by_alias = {f"_key_{i}": name for i, name in enumerate(key)}
    key_cols = [column(name).alias(alias) for alias, name in key_by_alias.items()]
    join_keys = list(key_by_alias)
    existing_df = union_df.filter(F.col(_EXPORT) == 0).select(*key_cols, *existing_cols)
    updates_df = (
        union_df.filter(F.col(_EXPORT) > 0)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("_writes"), *update_aggs)
    )
    if buckets:
        joined_df = existing_df.join(
            updates_df.repartition(buckets, *join_keys).hint("merge"), join_keys, "full"
        )
    else:
        matched_keys_df = existing_df.select(join_keys).join(
            F.broadcast(updates_df.select(join_keys)), join_keys, "semi"
        )
        inserts_df = updates_df.join(F.broadcast(matched_keys_df), join_keys, "anti")
        joined_df = existing_df.join(
            F.broadcast(updates_df), join_keys, "left"
        ).unionByName(inserts_df, allowMissingColumns=True)
    merged_cols = {
        f"_winner_{i}": F.greatest(f"_held_{i}", f"_offered_{i}")
        for i in range(len(candidates))
    }
    output_key_cols = (F.col(alias).alias(name) for alias, name in key_by_alias.items())
    return (
        joined_df.withColumns(merged_cols)
        .select(*output_key_cols, *_extract_merged_columns(candidates))
        .select(*columns(col_names))
    )


def merge_cells(
    writes: Sequence[DataFrame], key: Sequence[str], timestamp_col: str
) -> DataFrame:
    """For each key and column, return the value from the latest write containing that column, even if it is null.

    Timestamp ties are broken by the greatest value, column by column, so a row may combine several writes.
    """
    union_df = _union_exports(writes)
    value_fields = [
        field
        for field in union_df.schema
        if field.name not in (*key, timestamp_col, _EXPORT)
    ]

    def latest_cell(name: str) -> Column:
        has_column = F.col(_EXPORT).isin(*_exports_with_column(writes, name))
        return F.max(
            F.when(has_column, comparable_row(union_df.schema, [timestamp_col, name]))
        )

    merged_df = union_df.groupBy(*columns(key)).agg(
        *(
            latest_cell(field.name).alias(f"_cell_{i}")
            for i, field in enumerate(value_fields)
        )
    )
    return merged_df.select(
        *columns(key),
        *(_extract_field(f"_cell_{i}", field) for i, field in enumerate(value_fields)),
    )


def comparable_row(schema: StructType, col_names: Sequence[str]) -> Column:
    """Pack the given columns into a struct that Spark can order, even if they contain maps."""
    return F.struct(
        *(
            _maps_to_entries(column(name), schema[name].dataType).alias(name)
            for name in col_names
        )
    )


def _merge_versions(
    union_df: DataFrame,
    key: Sequence[str],
    version_by: Sequence[str],
    exports_by_column: Mapping[str, tuple[int, ...]],
) -> DataFrame:
    candidates = _build_merge_candidates(union_df.schema, version_by, exports_by_column)
    aggregates = (
        F.max(candidate).alias(f"_winner_{i}")
        for i, (candidate, _) in enumerate(candidates)
    )
    return (
        union_df.groupBy(*columns(key))
        .agg(F.count("*"), *aggregates)
        .select(*columns(key), *_extract_merged_columns(candidates))
    )


def _build_merge_candidates(
    schema: StructType,
    version_by: Sequence[str],
    exports_by_column: Mapping[str, tuple[int, ...]],
) -> list[tuple[Column, list[StructField]]]:
    """Return a (candidate struct, fields) pair for each column group. The merge keeps the greatest candidate.

    With ``version_by``, columns present in the same exports are resolved together, so a tie never mixes two rows.
    """
    column_groups = defaultdict(list)
    for name, export_ids in exports_by_column.items():
        column_groups[export_ids if version_by else name].append(name)
    candidates = []
    for col_names in column_groups.values():
        candidate = comparable_row(
            schema, list(dict.fromkeys([*(version_by or [_EXPORT]), *col_names]))
        )
        candidates.append(
            (
                F.when(
                    F.col(_EXPORT).isin(*exports_by_column[col_names[0]]), candidate
                ),
                [schema[name] for name in col_names],
            )
        )
    return candidates


def _extract_merged_columns(
    candidates: Sequence[tuple[Column, list[StructField]]],
) -> list[Column]:
    return [
        _extract_field(f"_winner_{i}", field)
        for i, (_, fields) in enumerate(candidates)
        for field in fields
    ]


def _union_exports(exports: Sequence[DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.withColumn(_EXPORT, F.lit(export_id)) for export_id, df in enumerate(exports)
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def _exports_with_column(exports: Sequence[DataFrame], name: str) -> tuple[int, ...]:
    return tuple(
        export_id for export_id, df in enumerate(exports) if name in df.columns
    )


def _extract_field(struct_col: str, field: StructField) -> Column:
    return _entries_to_maps(F.col(struct_col)[field.name], field.dataType).alias(
        field.name
    )


def _contains_map(data_type: DataType) -> bool:
    return (
        _contains_map(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else isinstance(data_type, MapType)
    )


def _maps_to_entries(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps to arrays of entries, since maps are not orderable in Spark."""
    if not _contains_map(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _maps_to_entries(element, data_type.elementType)
        )
    if _contains_map(data_type.valueType):
        value = F.transform_values(
            value, lambda _, element: _maps_to_entries(element, data_type.valueType)
        )
    return F.map_entries(value)


def _entries_to_maps(value: Column, data_type: DataType) -> Column:
    if not _contains_map(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _entries_to_maps(element, data_type.elementType)
        )
    value = F.map_from_entries(value)
    if _contains_map(data_type.valueType):
        value = F.transform_values(
            value, lambda _, element: _entries_to_maps(element, data_type.valueType)
        )
    return value
