"""Shuffle integer arrays as compressed binary payloads (parcels).

A corpus has one token for every few bytes, so shuffling one row per token would take several times the size of the
text. Instead, tokens sent to the same task are batched into a single binary value.
"""

import struct
from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from wardlens.llm.chunks import Columns, release_memory
from wardlens.operators.joins import union_all

# Per-array header: delta encoding flag, bytes per value, and compressed size.
_HEADER_FORMAT = "<?BQ"


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialise 64-bit integer arrays as compressed byte planes, delta-encoding those in ascending order."""
    parts = []
    for array in arrays:
        array = np.asarray(array).astype("<u8")
        is_sorted = bool(np.all(array[1:] >= array[:-1]))
        if is_sorted:
            array[1:] = np.diff(array)
        byte_width = max(-(-int(array.max(initial=0)).bit_length() // 8), 1)
        compressed = zstandard.compress(
            array.view(np.uint8).reshape(-1, 8)[:, :byte_width].T.tobytes(), 1
        )
        parts += [
            struct.pack(_HEADER_FORMAT, is_sorted, byte_width, len(compressed)),
            compressed,
        ]
    return b"".join(parts)


def unpack(parcel: bytes, *, arrays: int | None = None) -> list[np.ndarray]:
    """Deserialise the output of ``pack_arrays`` as signed integers, stopping after ``arrays`` arrays if given."""
    decoded, offset = [], 0
    while offset < len(parcel) and len(decoded) != arrays:
        is_delta_encoded, byte_width, size = struct.unpack_from(
            _HEADER_FORMAT, parcel, offset
        )
        offset += struct.calcsize(_HEADER_FORMAT) + size
        planes = np.frombuffer(
            zstandard.decompress(parcel[offset - size : offset]), np.uint8
        ).reshape(byte_width, -1)
        array = np.zeros(planes.shape[1], "<i8")
        for index, plane in enumerate(planes):
            array.view(np.uint8)[index::8] = plane
        decoded.append(np.cumsum(array, out=array) if is_delta_encoded else array)
    return decoded


def cogroup_and_apply(
    keys: Sequence[str], func: Callable[..., Columns], schema: str, **tables: DataFrame
) -> DataFrame:
    """Cogroup tables that have a ``parcel`` column by ``keys`` and apply ``func`` to produce each group's rows.

    ``func`` receives the key values positionally, plus one keyword argument per table listing the group's parcels.
    """
    table_names = list(tables)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_group(key, group):
        release_memory()
        parcels_by_table = defaultdict(list)
        for name, parcel in zip(group["kind"].to_pylist(), group["parcel"]):
            parcels_by_table[name].append(memoryview(parcel.as_buffer()))
        columns = func(
            *(value.as_py() for value in key),
            **{name: parcels_by_table[name] for name in table_names}
        )
        return pa.Table.from_pydict(columns, arrow_schema)

    tagged_tables = (
        table.select(*keys, F.lit(name).alias("kind"), "parcel")
        for name, table in tables.items()
    )
    return union_all(tagged_tables).groupBy(*keys).applyInArrow(process_group, schema)
