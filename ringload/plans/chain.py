"""Run several exports in dependency order."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from enum import StrEnum
from graphlib import TopologicalSorter

from ringload.plans.exports import ExportResult, bulk_export
from ringload.sources.datasets import Dataset
from ringload.sources.table import KeyedTable

logger = logging.getLogger(__name__)


class TaskState(StrEnum):
    WAITING = "WAITING"
    SUCCESS = "SUCCESS"
    ERROR = "ERROR"


@dataclass(frozen=True)
class ExportTask:
    """A single export in a chain.

    Attributes:
        after: names of the upstream tasks that must succeed before this one starts.
        export: the export function, such as ``append_export`` or ``partial(bulk_export, throttle=...)``.
    """

    name: str
    source: Dataset
    table: KeyedTable
    after: Sequence[str] = ()
    export: Callable[[Dataset, KeyedTable], ExportResult] = bulk_export


@dataclass
class ChainReport:
    """The state of each task, and the results of completed or skipped tasks."""

    states: dict[str, TaskState]
    results: dict[str, ExportResult] = field(default_factory=dict)

    def wrote(self, name: str) -> bool:
        """Return whether this run exported the task's dataset."""
        return name in self.results and not self.results[name].skipped


class ChainError(RuntimeError):
    """Raised when a task fails and aborts the chain. The original exception is chained as the cause."""

    def __init__(self, task_name: str, report: ChainReport):
        super().__init__(f"export task {task_name!r} failed")
        self.report = report


def run_chain(tasks: Sequence[ExportTask]) -> ChainReport:
    """Run the tasks in topological order, stopping at the first error.

    Unknown and cyclic dependencies raise ``ValueError`` before anything is written. Completed exports
    have success markers, so a rerun resumes from the failed task.
    """
    tasks_by_name = {task.name: task for task in tasks}
    if len(tasks_by_name) < len(tasks):
        raise ValueError("task names must be unique")
    unknown_deps = {
        name for task in tasks for name in task.after
    } - tasks_by_name.keys()
    if unknown_deps:
        raise ValueError(f"unknown dependencies: {sorted(unknown_deps)}")
    execution_order = list(
        TopologicalSorter({task.name: task.after for task in tasks}).static_order()
    )

    report = ChainReport(dict.fromkeys(tasks_by_name, TaskState.WAITING))
    for task in map(tasks_by_name.get, execution_order):
        try:
            report.results[task.name] = task.export(task.source, task.table)
        except Exception as error:
            report.states[task.name] = TaskState.ERROR
            raise ChainError(task.name, report) from error
        report.states[task.name] = TaskState.SUCCESS
        logger.info("export task %s succeeded", task.name)
    return report
