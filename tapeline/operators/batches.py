"""Helpers for the steps that work on Arrow batches inside tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def compute_series_ids(rows: pa.Table, by: Sequence[str]) -> np.ndarray:
    """For each row, a number from 0 without holes that it shares with the rows that are equal in ``by``."""
    numbers = np.zeros(rows.num_rows, np.int64)
    for name in by:
        numbers = _dictionary_encode(
            pa.array(
                numbers * rows.num_rows
                + _dictionary_encode(rows[name].combine_chunks())
            )
        )
    return numbers


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return (
        values.dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )
