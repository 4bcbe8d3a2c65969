"""What the operators need from the session: importable code on executors, small batches and little disk."""

import io
import zipfile
from collections.abc import Callable
from contextlib import ExitStack
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

import rostermart
from rostermart.sources.scratch import materialize, materialized, create_scratch_folder

# Python works on whole batches and needs some tens of bytes per character, so Spark's 64 MB are too many.
BATCH_BYTES = "2m"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_initialized_contexts = WeakSet()
_temporary_steps: ContextVar[ExitStack | None] = ContextVar(
    "temporary_steps", default=None
)


def prepare_workers(spark: SparkSession) -> None:
    """Send this library to the Python workers, once, and bound their batches unless the user has done so."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    if spark.sparkContext not in _initialized_contexts:
        folder = create_scratch_folder(spark, "code")
        archive = f"{folder.name}.zip"
        folder.publish(archive, _zip_library())
        spark.sparkContext.addPyFile((folder / archive).absolute().path)
        _initialized_contexts.add(spark.sparkContext)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a step's result to the shared checkpoint folder and free the shuffle files that led to it.

    Later steps, and their retries after an executor is lost, start from the written rows.
    """
    settings = rows.sparkSession.conf
    steps = _temporary_steps.get()
    before = settings.get(_CLEANUP_SETTING)
    settings.set(_CLEANUP_SETTING, "true")
    try:
        return (
            steps.enter_context(materialized(rows, purpose))
            if steps
            else materialize(rows, purpose)
        )
    finally:
        settings.set(_CLEANUP_SETTING, before)


def keeping_only_the_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Make an operator store its result and then remove the steps that it has `stored` on the way."""

    @wraps(operator)
    def run(*args, **options) -> DataFrame:
        with ExitStack() as steps:
            outside = _temporary_steps.set(steps)
            try:
                result = operator(*args, **options)
            finally:
                _temporary_steps.reset(outside)
            return stored(result, operator.__name__)

    return run


def _zip_library() -> bytes:
    package = Path(rostermart.__file__).parent
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    return content.getvalue()
