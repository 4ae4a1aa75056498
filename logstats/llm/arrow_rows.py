"""Add columns computed from a text column in Arrow batches, keeping all other columns of the rows."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PIECE_BYTES = 1 << 19


def _text_bounds(texts: pa.Array) -> np.ndarray:
    """Byte offsets of the texts, one more than there are texts."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def text_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts of a column without nulls as one run of UTF-8 bytes, and where each begins and ends in it."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    bounds = _text_bounds(texts)
    data = texts.buffers()[2]
    held = data[int(bounds[0]):int(bounds[-1])].to_pybytes() if data is not None and bounds[-1] > bounds[0] else b""
    return held, bounds - bounds[0]


def pieces(batch: pa.RecordBatch, column: str, most_bytes: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of rows with about ``most_bytes`` of text each; a longer text is a piece of its own.

    Yields the rows and their texts, nulls as empty texts.  Every text is whole.
    """
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.string()), "")
    if not len(texts):
        return
    bounds = _text_bounds(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most_bytes, side="right")) - 1)
        yield batch.slice(first, last - first), texts.slice(first, last - first)
        first = last


def whole_rows(df: DataFrame) -> DataFrame:
    """Each row as one struct column ``row``, so that columns added beside it can't clash with its own."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"))


def keyed_rows(df: DataFrame) -> DataFrame:
    """``whole_rows`` with 96 bits of hashes, ``k1`` and ``k2``, that name a row by its content.

    Rows that differ only in columns that Spark can't hash, such as maps, have one name.
    """
    hashed = [F.col(f"row.`{f.name}`") for f in df.schema if not re.search("map<|variant", f.dataType.simpleString())]
    return whole_rows(df).select(F.xxhash64(*hashed).alias("k1"), F.hash(*hashed).alias("k2"), "row")


def add_columns(df: DataFrame, column: str | Column, added: str, compute: Callable[..., list],
                beside: str | Column | None = None) -> DataFrame:
    """Add the columns of the DDL string ``added``, computed by ``compute`` from the texts of ``column``,
    a name or an expression.

    ``compute`` gets the texts of some rows, never null, and returns one array
    or list per added column.  With ``beside``, a further column or expression,
    it gets the strings of that as well, which may be null.  A column of ``df`` with the name of an added
    one, in any case, gives way to it.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    # As one struct, so that the columns' own names and types don't matter on the way.
    own = F.struct(F.lit(True).alias("_row"), *[df[f"`{c}`"] for c in df.columns if c.lower() not in taken]).alias("row")
    read = [(df[f"`{c}`"] if isinstance(c, str) else c).cast("string").alias(name)
            for c, name in ((column, "text"), (beside, "beside")) if c is not None]
    rows = df.select(own, *read)
    types = [_arrow_type(f.dataType.simpleString()) for f in new]
    names = ["row", *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, texts in pieces(batch, "text"):
                made = [x if isinstance(x, pa.Array) else pa.array(x, type=t)
                        for x, t in zip(compute(texts, *piece.columns[2:]), types, strict=True)]
                yield pa.RecordBatch.from_arrays([piece.column(0), *made], names=names)

    added_to = rows.mapInArrow(run, StructType([rows.schema["row"], *new]))
    return added_to.select(*[F.col(f"row.`{n}`") for n in rows.schema["row"].dataType.names[1:]], *new.names)


def _arrow_type(name: str) -> pa.DataType:
    known = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
             "string": pa.string(), "binary": pa.binary()}
    if name.startswith("array<"):
        return pa.list_(_arrow_type(name[6:-1]))
    return known[name]
