"""Helpers for running NumPy code on a DataFrame's text column in chunks of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from viewguard.llm.text import shingle_sets
from viewguard.storage.folders import Folder
from viewguard.storage.scratch import new_scratch_path

# Small enough for the per-character arrays to fit in the CPU cache.
CHUNK_BYTES = 2**17

_shipped_to: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, even on executors where it is not installed."""
    if spark.sparkContext in _shipped_to:
        return
    package_dir = Path(__file__).resolve().parents[1]
    # A package imported from an archive was already submitted with the job.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        folder, _, filename = f"{new_scratch_path(spark, 'code')}.zip".rpartition("/")
        Folder(spark, folder).write_bytes(filename, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder}/{filename}")
    _shipped_to.add(spark.sparkContext)


def iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield whole texts in order, in chunks of about ``CHUNK_BYTES``. Nulls become empty texts."""
    texts = pc.fill_null(texts, "")
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64) // CHUNK_BYTES
    )
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end].to_pylist()


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Compute each text's sorted, distinct shingle hashes, one chunk of texts at a time."""
    return [
        shingle_set
        for chunk in iter_text_chunks(texts)
        for shingle_set in shingle_sets(chunk, shingle_words)
    ]


def map_texts(
    text: Column | str, func: Callable[[list[str]], list | np.ndarray], result_type: str
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF. It must return one value per text."""
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), arrow_type) for chunk in iter_text_chunks(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply_in_chunks, result_type)(text)
