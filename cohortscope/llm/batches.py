"""Helpers for running NumPy and Arrow code on a text column in size-bounded batches."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cohortscope.llm.arrays import batch_slices

# Bytes of text that a task processes at once; small enough to fit in the CPU cache.
BYTES_PER_BATCH = 512 * 1024


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Batch whole texts by byte size, so that memory usage doesn't grow with the row count."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    return (texts[rows] for rows in batch_slices(sizes, BYTES_PER_BATCH))


def apply_text_udf(batch_fn: Callable[[pa.Array], Mapping], ddl: str) -> Column:
    """Apply `batch_fn` to batches of the `text` column, returning a struct with the schema `ddl`.

    `batch_fn` returns its results keyed by field name. Only the text is sent to Python; the other
    columns stay in the JVM and can be pruned.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    def process_batch(texts: pa.Array) -> pa.Array:
        values = batch_fn(texts)
        columns = [pa.array(values[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @F.arrow_udf(schema)
    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = [process_batch(batch) for batch in iter_text_batches(texts)]
        return pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()

    return process_texts(F.col("text").cast("string"))
