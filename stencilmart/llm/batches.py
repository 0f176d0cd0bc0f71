"""Run vectorised text functions on Arrow batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20
"""Target bytes of text per batch. A task's memory usage is a small multiple of this."""

TextFunction = Callable[[pa.Array], list[tuple]]
"""A function that maps a batch of texts to one tuple of values per text."""

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MALLOC_REUSE_BYTES = 31 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about :data:`BATCH_BYTES`, unless the session already sets a limit.

    With Spark's default, the JVM and the Python worker each hold several copies of 64 MB of text
    per task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def iter_byte_batches(texts: pa.Array) -> Iterator[slice]:
    """Yield batch slices of ``texts``, ending each once its size reaches :data:`BATCH_BYTES`."""
    # Allocate and free one large block so malloc reuses smaller blocks instead of remapping them.
    np.empty(_MALLOC_REUSE_BYTES, np.uint8)
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + BATCH_BYTES)), len(texts)
        )
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    function: TextFunction, schema_ddl: str, text: Column | str
) -> Column:
    """Apply ``function`` as an Arrow UDF returning a struct; null text is treated as empty."""
    limit_arrow_batch_size(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute(texts: pa.Array) -> pa.Array:
        results = (
            function(texts[batch].fill_null("")) for batch in iter_byte_batches(texts)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return arrow_udf(compute, schema)(text)


def with_text_fields(
    rows: DataFrame, function: TextFunction, schema_ddl: str, text: str
) -> DataFrame:
    """Add the fields from :func:`apply_text_udf` as columns, replacing any with the same name."""
    result = apply_text_udf(function, schema_ddl, text)
    return rows.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema_ddl).names}
    )
