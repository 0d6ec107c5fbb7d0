"""Convert vectors between Arrow batches and NumPy arrays inside a Spark task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays, or ``pack_matrix`` output of this ``dtype``, to a matrix."""
    if pa.types.is_nested(vectors.type):
        return np.asarray(pc.list_flatten(vectors), dtype=dtype).reshape(
            len(vectors), -1
        )
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    combined = pa.concat_arrays([chunk.cast(pa.large_binary()) for chunk in chunks])
    return np.frombuffer(
        combined.buffers()[2][: combined.total_values_length], dtype
    ).reshape(len(vectors), -1)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into a column of lists with the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def pack_matrix(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each row as raw bytes. Spark copies binary values in bulk but converts arrays element by element."""
    rows = pa.Array.from_buffers(
        pa.binary(matrix[0].nbytes), len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )
    return rows.cast(pa.binary())


def positions_by_label(labels: np.ndarray, n_labels: int) -> list[np.ndarray]:
    """Group indices by label, returning one ascending index array per label, starting at label 0."""
    return np.split(
        np.argsort(labels, kind="stable"),
        np.cumsum(np.bincount(labels, minlength=n_labels))[:-1],
    )


def sparse_dots(shorter: pa.Array, longer: pa.Array) -> pa.Array:
    """Compute row-wise dot products of sparse vectors, each a struct of ``keys`` and ``values`` arrays."""

    def explode_entries(vectors: pa.StructArray, value_col: str) -> pa.Table:
        keys, values = vectors.flatten()
        return pa.table(
            {
                "row": pc.list_parent_indices(keys),
                "key": keys.flatten(),
                value_col: values.flatten(),
            }
        )

    joined = explode_entries(longer, "x").join(
        explode_entries(shorter, "y"),
        ["row", "key"],
        join_type="inner",
        use_threads=False,
    )
    return pa.array(
        np.bincount(joined["row"], pc.multiply(joined["x"], joined["y"]), len(shorter)),
        pa.float64(),
    )
