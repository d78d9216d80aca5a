"""Utilities for running NumPy code on executors over Arrow batches of text."""

from __future__ import annotations

import ctypes
import io
import platform
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from tunetrail.sources import folders
from tunetrail.sources.scratch import create_scratch_folder

SLICE_BYTES = 2 << 20

# The executor and the Python worker each hold several copies of a batch. Spark's default batch limit is 64 MB.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "3900k"


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to arrays of complete texts, treating nulls as empty strings.

    To bound worker memory, each call receives about ``max_bytes`` of text, or a single longer text. The UDF is
    marked non-deterministic only to stop Spark from evaluating it twice when its result is filtered.
    If the session has no Arrow batch byte limit configured, it is set to about 4 MB.
    """
    spark = SparkSession.active()
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)

    def apply(*columns: pa.Array) -> pa.Array:
        texts = columns[0].fill_null("")
        chunks = _slice_by_bytes(pc.binary_length(texts).to_numpy(), max_bytes)
        results = [
            func(texts[chunk], *(column[chunk] for column in columns[1:]))
            for chunk in chunks
        ]
        _release_freed_memory()
        return pa.concat_arrays(results)

    text = col(text) if isinstance(text, str) else text
    return arrow_udf(apply, return_type).asNondeterministic()(
        text.cast("string"), *extra_cols
    )


def _release_freed_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _slice_by_bytes(sizes: np.ndarray, max_bytes: int) -> Iterator[slice]:
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting existing columns with the same names."""
    tmp_col = f"_{uuid.uuid4().hex}"
    df = df.withColumn(tmp_col, struct)
    return df.withColumns(
        {field: col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing invalid bytes with U+FFFD since Spark does not guarantee valid UTF-8."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ``[start, start + size)`` ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


@cache
def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, whether or not it is installed there."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files("tunetrail"), "tunetrail"):
            archive.writestr(name, source.read_bytes())
    path = f"{create_scratch_folder(spark, 'library')}/tunetrail-{uuid.uuid4().hex}.zip"
    file_system, hadoop_path = folders.locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    stream.write(buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(hadoop_path).toString())


def _iter_source_files(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
