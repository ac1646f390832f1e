"""Spark session setup, configuration helpers, and concurrent execution of independent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect results, so the library also works with an externally created session.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Parquet data expands to several times its on-disk size when decoded.
_INPUT_BYTES_PER_SHUFFLE_PARTITION = 256 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when it is set by ``spark-submit``."""
    builder = SparkSession.builder.appName("ringload").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the shuffle partition count to suit the Parquet input size. AQE coalesces small shuffles."""
    required_partitions = input_bytes // _INPUT_BYTES_PER_SHUFFLE_PARTITION
    if required_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", required_partitions)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> Iterator[None]:
    """Temporarily override session settings; None unsets a key. The change affects all threads using the session."""

    def apply_settings(values: Mapping[str, str | None]) -> None:
        for name, value in values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    original_settings = spark.conf.getAll
    try:
        apply_settings(settings)
        yield
    finally:
        apply_settings({name: original_settings.get(name) for name in settings})


def run_together(spark: SparkSession, *actions: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising, so no write continues in the background.
    """

    def run_in_session(action: Callable[[], Result]) -> Result:
        # A new thread has no active session, which Spark needs to resolve data sources and some settings.
        getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
            spark._jsparkSession
        )
        return action()

    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), action)
            for action in actions
        ]
    return [future.result() for future in futures]
