"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hedonic.session import scratch_path
from hedonic.sources.tables import table_path

BATCH_BYTES = "8m"


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``, a folder or any Hadoop URI."""
    return spark.read.parquet(table_path(root, name))


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Later jobs reuse the rows, and a lost executor costs no recomputation.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_held: dict[str, object] = {}


def once_per_worker(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once in each Python worker for all tasks that ``hold`` the
    ``name``."""
    if name not in _held:
        _held[name] = make()
    return _held[name]


def _let_go(hold: str | None) -> None:
    for name in [x for x in _held if x != hold]:
        del _held[name]
    pa.default_memory_pool().release_unused()


def map_task(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
             schema: str | StructType, hold: str | None = None) -> DataFrame:
    """``run`` applied to all Arrow batches of each partition of ``df`` in parallel.

    The session is told to keep batches to ``BATCH_BYTES``, because tasks hold the
    texts of a batch several times over while they work on it.  Workers outlive tasks, so
    each task first frees what others kept by ``once_per_worker``, but for ``hold``, and the
    buffers that Arrow keeps for reuse.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _let_go(hold)
        return run(batches)
    return df.mapInArrow(task, schema)


def map_arrow(df: DataFrame, rows: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
              schema: str | StructType, hold: str | None = None) -> DataFrame:
    """``rows`` applied to each Arrow batch of ``df``, as by ``map_task``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from rows(batch)
    return map_task(df, run, schema, hold)
