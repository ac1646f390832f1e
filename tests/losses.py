"""Simulate the loss of shuffle output during a job, as happens when a Spark executor fails."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark import Accumulator, TaskContext
from pyspark.sql import DataFrame

_TIMEOUT_SECONDS = 120


@contextmanager
def losing_shuffle_output(
    rows: DataFrame, signals: Path
) -> Iterator[tuple[DataFrame, Accumulator]]:
    """Yield an instrumented DataFrame and an accumulator of rows read. ``rows`` needs at least three partitions.

    The task for partition 0 blocks until the other tasks in its stage finish and all map output has been removed.
    """
    sc = rows.sparkSession.sparkContext
    rows_read = sc.accumulator(0)
    lost_marker = signals / "lost"
    stop_event = threading.Event()

    def block_and_count(batches):
        if (task := TaskContext.get()).partitionId() == 0 and not lost_marker.exists():
            (signals / f"holding-{task.stageId()}").touch()
            deadline = time.monotonic() + _TIMEOUT_SECONDS
            while not lost_marker.exists() and time.monotonic() < deadline:
                time.sleep(0.02)
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def inject_shuffle_loss():
        while not stop_event.wait(0.02):
            blocked_stage_ids = (
                int(path.name.partition("-")[2]) for path in signals.glob("holding-*")
            )
            stages = map(sc.statusTracker().getStageInfo, blocked_stage_ids)
            if any(
                stage and stage.numCompletedTasks == stage.numTasks - 1
                for stage in stages
            ):
                spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                lost_marker.touch()
                return

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield rows.mapInArrow(block_and_count, rows.schema), rows_read
    finally:
        stop_event.set()
        injector_thread.join()
    assert lost_marker.exists()
