"""Helpers for running vectorized code on executors and materializing results so they survive executor loss."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from importlib.util import find_spec
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

import tidehouse
from tidehouse.llm.arrays import bounded_slices
from tidehouse.llm.text import TextBatch
from tidehouse.session import Materializer, default_settings
from tidehouse.warehouse.folders import Folder, create_scratch_folder, temporary_folder

Batches = Iterator[pa.RecordBatch]

# Process text in slices of this size so that task memory usage is independent of Spark's batch size.
SLICE_BYTES = 2**20

_STORE_SETTINGS = {
    # Shuffle files only waste disk space once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep batches small: both the executor and its Python worker hold a copy, and they are sliced anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}
# A row can be several megabytes, so use small row groups and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_worker_states: dict[uuid.UUID, dict] = {}


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors if they cannot already import it."""
    if spark.sparkContext not in _contexts_with_library and not _workers_have_library(
        spark
    ):
        package_dir = Path(tidehouse.__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_file = create_scratch_folder(spark).write_file(
            f"tidehouse-{uuid.uuid4().hex}.zip", zip_buffer.getvalue()
        )
        spark.sparkContext.addPyFile(zip_file.uri())
    _contexts_with_library.add(spark.sparkContext)


def _workers_have_library(spark: SparkSession) -> bool:
    def check_importable(batches: Batches) -> Batches:
        return (
            pa.record_batch({"found": [find_spec("tidehouse") is not None]})
            for _ in batches
        )

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(check_importable, "found boolean")
        .collect()[0]
        .found
    )


def store(rows: DataFrame, home: Folder | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet under ``home`` (shared scratch space by default) and read it back."""
    folder = (home or create_scratch_folder(rows.sparkSession)) / uuid.uuid4().hex
    with default_settings(rows.sparkSession, _STORE_SETTINGS):
        rows.write.options(**_PARQUET_OPTIONS).parquet(folder.path)
    return folder.read(rows.schema)


@contextmanager
def storing(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``store`` function for intermediate results, which are deleted when the context exits."""
    with temporary_folder(spark) as temp_folder:
        yield partial(store, home=temp_folder)


def text_slices(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches into slices with at most ``max_bytes`` of ``text``. An oversized row gets its own slice."""
    for batch in batches:
        for row_slice in bounded_slices(TextBatch.of(batch["text"]).offsets, max_bytes):
            yield batch[row_slice]


def worker_state() -> dict:
    """Return the worker-local state shared by tasks of the current step. It is cleared when the step changes."""
    return next(iter(_worker_states.values()))


def _wrap_worker_step[Result](
    spark: SparkSession, work: Callable[..., Result]
) -> Callable[..., Result]:
    """Ship the package and wrap ``work`` so that workers release the previous step's memory before running it."""
    ship_library(spark)
    return partial(_run_step, uuid.uuid4(), work)


def _run_step[Result](
    step: uuid.UUID, work: Callable[..., Result], *arguments: object
) -> Result:
    if step not in _worker_states:
        _worker_states.clear()
        _worker_states[step] = {}
        pa.default_memory_pool().release_unused()
    return work(*arguments)


def map_partitions(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``work`` to each partition's iterator of Arrow batches."""
    return rows.mapInArrow(_wrap_worker_step(rows.sparkSession, work), schema)


def map_texts(
    rows: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``work`` to batches sliced by ``text`` size. Each call may return any number of rows."""
    return map_partitions(rows, lambda batches: map(work, text_slices(batches)), schema)


def map_groups(
    rows: DataFrame, key: str, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``work`` to each group. The caller must choose a key that keeps group sizes bounded."""
    step = _wrap_worker_step(rows.sparkSession, work)

    def process_group(group: pa.Table) -> pa.Table:
        return step(group)

    return rows.groupBy(key).applyInArrow(process_group, schema)


def map_cogroups(
    rows: DataFrame,
    key: str,
    other_rows: DataFrame,
    other_key: str,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames by key and apply ``work`` to each pair of groups."""
    step = _wrap_worker_step(rows.sparkSession, work)

    def process_cogroup(group: pa.Table, other_group: pa.Table) -> pa.Table:
        return step(group, other_group)

    return (
        rows.groupBy(key)
        .cogroup(other_rows.groupBy(other_key))
        .applyInArrow(process_cogroup, schema)
    )


def annotate(
    docs: DataFrame,
    work: Callable[[TextBatch], pa.RecordBatch],
    schema: str,
    text_column: Column | str = "text",
) -> DataFrame:
    """Add the columns that ``work`` computes from the text, replacing existing columns with the same names."""
    step = _wrap_worker_step(docs.sparkSession, work)

    @arrow_udf(schema)
    def compute_annotations(texts: pa.Array) -> pa.Array:
        slices = text_slices(iter([pa.record_batch({"text": texts})]))
        return pa.concat_arrays(
            [step(TextBatch.of(batch["text"])).to_struct_array() for batch in slices]
        )

    annotation_struct = compute_annotations(text_column)
    return docs.withColumns(
        {name: annotation_struct[name] for name in compute_annotations.returnType.names}
    )
