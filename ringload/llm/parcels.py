"""Batch small records into few shuffle rows. Each message is an Arrow table of one ``kind`` for one ``block``."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ringload.llm.arrays import group_indices_by_key

MESSAGE_SCHEMA = "block int, kind string, data binary, records long, fresh long"
_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "kind": pa.string(),
        "data": pa.binary(),
        "records": pa.int64(),
        "fresh": pa.int64(),
    }
)


def packed(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, records.schema) as writer:
        writer.write_table(records.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpacked(data: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(data.as_py()).read_all()


def pack_messages(
    kind: str, records: pa.Table, block_ids: np.ndarray | int
) -> pa.Table:
    """Serialize records into one message per destination block, with counts of total and ``fresh`` records."""
    groups = (
        [(block_ids, records)]
        if np.isscalar(block_ids)
        else (
            (block, records.take(indices))
            for block, indices in group_indices_by_key(block_ids)
        )
    )
    rows = [
        (block, kind, packed(group), len(group), _count_fresh(group))
        for block, group in groups
        if len(group)
    ]
    return pa.Table.from_pylist(
        [dict(zip(_ARROW_SCHEMA.names, row)) for row in rows], _ARROW_SCHEMA
    )


def filter_by_kind(messages: pa.Table, kind: str) -> pa.Table:
    return messages.filter(pc.equal(messages["kind"], kind))


def unpack_messages(
    messages: pa.Table, kind: str, default: pa.Table | None = None
) -> pa.Table | None:
    """Deserialize and concatenate all messages of the given kind, or return ``default`` if there are none."""
    tables = [
        unpacked(data)
        for message_kind, data in zip(messages["kind"].to_pylist(), messages["data"])
        if message_kind == kind
    ]
    return pa.concat_tables(tables) if tables else default


def map_batches(
    df: DataFrame,
    func: Callable[[pa.Table], Iterable[pa.Table]],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch and return the resulting tables as a DataFrame."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for table in func(pa.Table.from_batches([batch])):
                yield from table.to_batches()

    return df.mapInArrow(apply, schema)


def map_blocks(
    messages: DataFrame,
    num_blocks: int,
    func: Callable[[int, pa.Table], Iterable[pa.Table]],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Repartition by ``block`` and apply ``func`` to each block's id and rows, using one task per block."""

    def apply(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for table in func(key[0].as_py(), pa.Table.from_batches(list(batches))):
            yield from table.to_batches()

    return (
        messages.repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(apply, schema)
    )


def _count_fresh(records: pa.Table) -> int:
    return pc.sum(records["fresh"]).as_py() if "fresh" in records.column_names else 0
