"""Export large datasets to keyed tables in a wide-column store using PySpark."""

from ringload.operators.census import EVEN_KEYS, KeyCensus, take_census
from ringload.plans.attempt import UnloadableRowsError
from ringload.plans.chain import ChainError, ExportTask, run_chain
from ringload.plans.exports import ExportResult, append_export, bulk_export
from ringload.plans.fanout import append_to_tables
from ringload.plans.manifest import read_manifest
from ringload.plans.spec import SchemaError, TableSpec
from ringload.session import build_session
from ringload.sources.cluster import ClusterTable
from ringload.sources.datasets import Dataset
from ringload.sources.delivery import DamagedRunError, MissingSettingError, Throttle
from ringload.sources.partitions import read_partitions
from ringload.sources.table import KeyedTable

__all__ = [
    "ChainError",
    "ClusterTable",
    "DamagedRunError",
    "Dataset",
    "EVEN_KEYS",
    "ExportResult",
    "ExportTask",
    "KeyCensus",
    "KeyedTable",
    "MissingSettingError",
    "SchemaError",
    "TableSpec",
    "Throttle",
    "UnloadableRowsError",
    "append_export",
    "append_to_tables",
    "build_session",
    "bulk_export",
    "read_manifest",
    "read_partitions",
    "run_chain",
    "take_census",
]
