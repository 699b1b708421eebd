"""Helpers for running Python on executors over size-limited Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from touchline.sources.files import Location
from touchline.sources.scratch import new_scratch_path

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_LENGTH = 1 << 19
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 64


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this library to the executors and limit the Arrow batch size.

    Spark's default of 10,000 rows per batch is too large for documents. A byte limit already
    configured on the session is preserved.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 << 20)
    _distribute_library(spark.sparkContext)


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a string or array column.

    ``func`` is broadcast, so it may reference a model or vocabulary, but nothing that grows
    with the data.
    """
    spark = SparkSession.active()
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply_in_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.value(chunk) for chunk in iter_slices(values)]
        )

    return arrow_udf(apply_in_slices, return_type)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about 500,000 bytes or elements, without splitting any string or list."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_func(values).fill_null(0).to_numpy()) // _SLICE_LENGTH
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(values)]
    ):
        yield values[start:end]


class WordCache(dict):
    """A size-limited cache of per-word results from the bound method ``compute``.

    When full, it evicts the newer half of its entries, since frequent words tend to be seen first.
    """

    def __init__(self, compute: Callable):
        # The method's instance owns this cache; a reference cycle would keep both in worker memory.
        self._compute = WeakMethod(compute)

    def __reduce__(self) -> tuple:
        return WordCache, (self._compute(),)

    def __missing__(self, word: str | bytes) -> object:
        result = self._compute()(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                for _ in range(_MAX_CACHED_WORDS // 2):
                    self.popitem()
            self[word] = result
        return result


@cache
def _distribute_library(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    spark = SparkSession.active()
    zip_location = Location(spark, f"{new_scratch_path(spark, 'library')}.zip")
    zip_location.write_bytes(buffer.getvalue())
    context.addPyFile(zip_location.uri())
