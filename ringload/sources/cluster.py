"""A keyed table in a live cluster, accessed through a Spark data source such as the Cassandra connector."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ringload.functions.columns import columns
from ringload.functions.tokens import with_token
from ringload.operators.conform import to_utc_timestamps
from ringload.plans.spec import TableSpec
from ringload.sources.delivery import Throttle, write_runs
from ringload.sources.names import original_name, rename_columns
from ringload.sources.runs import SortedRun
from ringload.sources.storage import StoragePath
from ringload.sources.table import TableDefinition, KeyedTable

CONNECTOR_FORMAT = "org.apache.spark.sql.cassandra"
HOSTS_SETTING = "spark.cassandra.host"
HOSTS_OPTION = "spark.cassandra.connection.host"


class ClusterTable(KeyedTable):
    """Writes rows to the cluster and stores markers, quarantined rows and the batch log in a separate directory.

    Rows become visible in the cluster as they are written. Writes are idempotent, because an
    insert is an upsert on the primary key.

    Args:
        metadata_path: the directory for everything except the table's rows.
        execute_cql: executes one CQL statement, for example ``session.execute`` of a cluster client.
        options: additional data source options, such as ``spark.cassandra.connection.host``.
    """

    keeps_files = False

    def __init__(
        self,
        spark: SparkSession,
        metadata_path: str | StoragePath,
        spec: TableSpec,
        execute_cql: Callable[[str], object],
        options: Mapping[str, str] | None = None,
        source_format: str = CONNECTOR_FORMAT,
    ):
        if spec.version_by:
            raise ValueError(
                "in a cluster the later write wins; version_by needs a KeyedTable"
            )
        super().__init__(spark, metadata_path, spec)
        self._execute = execute_cql
        self._format = source_format
        self._options = {
            **(options or {}),
            "keyspace": spec.keyspace,
            "table": spec.name,
        }

    @classmethod
    def connect(
        cls, spark: SparkSession, metadata_path: str | StoragePath, spec: TableSpec
    ) -> "ClusterTable":
        """Return the table on the hosts listed in ``spark.cassandra.host``. Requires the Cassandra Python driver."""
        try:
            from cassandra.cluster import Cluster
        except ImportError as error:
            raise ImportError(
                "creating tables in a cluster needs the Python package cassandra"
            ) from error
        hosts = spark.conf.get(HOSTS_SETTING)

        def execute_cql(statement: str) -> None:
            with Cluster([host.strip() for host in hosts.split(",")]) as cluster:
                cluster.connect().execute(statement)

        return cls(spark, metadata_path, spec, execute_cql, {HOSTS_OPTION: hosts})

    def write_rows(
        self, df: DataFrame, folder: StoragePath, buckets: int | None = None
    ) -> None:
        write_cols = [name for name in self.stored_schema().names if name in df.columns]
        writer = to_utc_timestamps(
            rename_columns(df.select(*columns(write_cols)), original_name)
        ).write.format(self._format)
        writer.options(**self._options).mode("append").save()

    def receive_runs(
        self, runs: Sequence[SortedRun], folder: StoragePath, throttle: Throttle
    ) -> None:
        write_runs(runs, throttle, lambda df: self.write_rows(df, folder))

    def read(
        self,
        tokens: bool = False,
        without: str | None = None,
        as_of: datetime | None = None,
        write_times: bool = False,
    ) -> DataFrame:
        if without or as_of or write_times:
            raise ValueError("a cluster keeps no history of its exports")
        df = self.spark.read.format(self._format).options(**self._options).load()
        return with_token(df, self.spec.partition_key) if tokens else df

    def compact(self, min_batches: int = 2) -> None:
        """Do nothing, since the cluster manages its own compaction."""

    def _create(self, definition: TableDefinition) -> None:
        self._execute(definition.create_statement)
        super()._create(definition)
