"""Embeddings as whole-number vectors, on which scores and distances are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """One row of ``width`` numbers for each list; shorter lists are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(flat) == len(sizes) * width:
        return flat.reshape(len(sizes), width).astype(np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def whole_vectors(vectors: DataFrame, factor: int, width: int | None = None) -> DataFrame:
    """``vec_id`` and ``x``, the components as floor(factor * component).

    Left out are null vectors, those with a null or non-finite component and, with ``width``, those of
    another length. Components beyond 2**27 on either side count as 2**27, so that sums of their products
    fit a long."""
    limit = 1 << 27

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(sizes)
            faults = np.append(0, np.cumsum(~np.isfinite(flat)))
            fit = column.is_valid().to_numpy(zero_copy_only=False) & (faults[ends] == faults[ends - sizes])
            if width is not None:
                fit &= sizes == width
            x = np.floor(flat[np.repeat(fit, sizes)] * factor).clip(-limit, limit).astype(np.int32)
            starts = np.append(0, np.cumsum(sizes[fit])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(pa.array(fit)), pa.ListArray.from_arrays(pa.array(starts), pa.array(x))], ["vec_id", "x"])

    return vectors.select("vec_id", "embedding").mapInArrow(convert, "vec_id long, x array<int>")


def rows_that_fit(width: int, cells: int) -> int:
    """How many vectors of this width come to at most ``cells`` numbers, at least one."""
    return max(1, cells // max(1, width))
