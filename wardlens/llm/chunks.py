"""Helpers for running vectorised text functions in Spark tasks on chunks of bounded size.

A task's memory usage depends on ``CHUNK_BYTES`` and the longest text, never on the partition size.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

CHUNK_BYTES = 2 << 20
MAX_CHUNK_ROWS = 1 << 12

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of several texts, in order.

    For each word, ``codes`` holds its index in ``vocabulary`` and ``rows`` holds the index of its text.
    """

    codes: np.ndarray
    rows: np.ndarray
    vocabulary: pa.Array
    n_texts: int

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(np.searchsorted(self.rows, np.arange(self.n_texts + 1)))

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        values = vocab_values.cast(pa.float64()).to_numpy()
        return np.bincount(self.rows, values[self.codes], self.n_texts).astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word. Hashes are stable across chunks."""
        distinct = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(tokens).to_numpy())
    non_empty = codes != pc.index(encoded.dictionary, "").as_py()
    return TokenizedTexts(
        codes[non_empty], rows[non_empty], encoded.dictionary, len(texts)
    )


def split_alphanumeric_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of Unicode letters and digits."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " ")
    )


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and its offsets from 0 to the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Build a large binary or large string array by splitting ``data`` at ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into two parallel arrays: each element's range index and its value."""
    lengths = np.maximum(ends - starts, 0)
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(lengths) + lengths)[range_idx],
    )


def iter_text_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``CHUNK_BYTES`` of ``text``. An oversized text gets its own chunk."""
    for batch in batches:
        offsets = np.append(0, np.cumsum(pc.binary_length(batch["text"]).to_numpy()))
        start = 0
        while start < len(batch):
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right"))
                - 1
                - start
            )
            size = min(max(rows_within_limit, 1), MAX_CHUNK_ROWS)
            yield batch.slice(start, size)
            start += size


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy use separate heaps, and each would stay at its peak size."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to arrays or lists."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_text_to_columns(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], added_schema: str
) -> DataFrame:
    """Replace ``text`` with the ``added_schema`` columns, which ``func`` computes for every row of a chunk."""
    passthrough_schema = df.drop("text").schema
    passthrough_columns = passthrough_schema.fieldNames()

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            yield {**{name: chunk[name] for name in passthrough_columns}, **func(chunk)}

    return map_batches(
        df,
        process_partition,
        StructType([*passthrough_schema, *DataType.fromDDL(added_schema)]),
    )


def sum_counts(
    df: DataFrame, count_func: Callable[[Batches], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """Sum the integer vectors of length ``size`` that ``count_func`` yields across all partitions.

    Only the total is collected to the driver.
    """

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        subtotal = sum(count_func(batches), np.zeros(size, np.int64))
        yield {"slot": np.flatnonzero(subtotal), "n": subtotal[subtotal != 0]}

    totals = (
        map_batches(df, sum_partition, "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    vector = np.zeros(size, np.int64)
    vector[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    return vector
