"""Column expressions for document tables, which have at least ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    sha2,
    shiftrightunsigned,
    substring,
    unhex,
    xxhash64,
)

from tastemill.llm.tasks.arrays import (
    BLOCK_BYTES,
    Ragged,
    chunk_ranges,
    from_binary,
    release_memory,
)


def utf8_bytes(text: Column | None = None) -> Column:
    """Encode a column (``text`` by default) as UTF-8 bytes, treating null as an empty string."""
    return coalesce(
        (col("text") if text is None else text).cast("string"), lit("")
    ).cast("binary")


def doc_id_or_surrogate(
    doc_id: Column | None = None, text: Column | None = None
) -> Column:
    """Return ``doc_id`` or, if it is null, a surrogate key of at least 2**62 hashed from the text."""
    surrogate_id = shiftrightunsigned(xxhash64(utf8_bytes(text)), 2) + lit(1 << 62)
    return coalesce(
        (col("doc_id") if doc_id is None else doc_id).cast("long"), surrogate_id
    )


def document_key() -> dict[str, Column]:
    """Return a non-null composite key that identifies a document, even when different texts share an id."""
    return {"doc": doc_id_or_surrogate(), "variant": F.hash(utf8_bytes())}


def fingerprint(text: Column) -> Column:
    """Return a 128-bit content hash (truncated SHA-256) for exact matching of texts."""
    return unhex(substring(sha2(text, 256), 1, 32))


def make_text_udf(
    block_fn: Callable[[Ragged], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps a block of byte strings to one value per string."""

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        block_ranges = list(chunk_ranges(from_binary(texts).lengths, block_bytes)) or [
            (0, 0)
        ]
        values = pa.concat_arrays(
            [block_fn(from_binary(texts[start:end])) for start, end in block_ranges]
        )
        release_memory()
        return values

    return apply
