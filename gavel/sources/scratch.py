"""Intermediate results that survive the loss of an executor."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from gavel.sources.files import make_temporary_folder

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


class Scratch:
    """A new folder below `spark.checkpoint.dir` for intermediate tables.

    It is removed by `release`, at the end of its own `with` block, or else when the application
    ends. Unless it is `lasting`, a surrounding `releasing_scratch` removes it too.
    """

    def __init__(
        self, spark: SparkSession, purpose: str, lasting: bool = False
    ) -> None:
        self.folder = (
            f"{_shared_root(spark).rstrip('/')}/gavel-{purpose}-{uuid.uuid4().hex}"
        )
        self._spark = spark
        self.release = make_temporary_folder(spark, self.folder)
        if not lasting:
            _register_cleanup(self)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        self.release()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Compute `rows` once into a table and return a frame that reads it.

        This cuts the lineage, lets later readers prune columns and tells the planner the true size.
        """
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder below `spark.checkpoint.dir` that lasts until the application ends."""
    return Scratch(spark, purpose).folder


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """`Scratch.keep` for a table that lasts until the application ends."""
    return Scratch(rows.sparkSession, purpose).keep(rows)


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Remove the scratch folders made in a block, or in a decorated job, when that ends."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def keeping_only_result[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Make a function store the frame that it returns, and release its other scratch folders."""

    @functools.wraps(compute)
    def stored(*arguments: P.args, **options: P.kwargs) -> DataFrame:
        with releasing_scratch():
            result = compute(*arguments, **options)
            scratch = Scratch(result.sparkSession, compute.__name__, lasting=True)
            result = scratch.keep(result)
        _register_cleanup(scratch)
        return result

    return stored


def _register_cleanup(scratch: Scratch) -> None:
    if cleanup := _cleanup.get():
        cleanup.callback(scratch.release)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Keep `rows` on the executors inside the block. Lost partitions are computed again."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
