"""Flat-array representations of text bytes, words and shingles, and an Arrow UDF that derives columns from them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    concat_ranges,
)

# Lookup tables for bytes.translate that map word bytes to 1. All non-ASCII bytes count as word bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

_CHUNK_BYTES = 1 << 19

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | list]


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored in one UTF-8 byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a batch from an Arrow string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def chunks(self, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[Texts]:
        """Yield consecutive whole texts in chunks of about ``chunk_bytes``, so derived arrays fit in the CPU cache."""
        for rows in slice_by_weight(self.lengths + 1, chunk_bytes):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def translate(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def cut(self, max_bytes: int) -> tuple[Texts, np.ndarray]:
        """Split each text evenly into one or more parts of at most ``max_bytes``. Return parts and per-text counts."""
        counts = np.maximum(1, -(-self.lengths // max_bytes))
        rows = segment_ids(counts)
        starts = (
            self.offsets[rows]
            + concat_ranges(0, counts) * self.lengths[rows] // counts[rows]
        )
        return Texts(self.data, np.append(starts, len(self.data))), counts

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


class Words:
    """The words in a batch of texts, ASCII-lowercased and indexed consecutively across the batch."""

    def __init__(self, texts: Texts, alphabet: bytes):
        is_word_byte = texts.translate(alphabet).view(bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[texts.offsets] = False
        self.data = texts.lower().data
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)
        self.rows = segment_ids(self.counts)
        self.hashes = hash_spans(self.data, self.starts, self.ends - self.starts)

    def spelling(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        lengths = self.ends[indices] - self.starts[indices]
        return Texts(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        ).to_arrow()

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and 64-bit hash of each ``size``-word shingle. Shingles never span texts."""
        count = max(0, len(self.hashes) - size + 1)
        hashes = self.hashes[:count]
        for offset in range(1, size):
            hashes = hashes * GOLDEN_RATIO_64 + self.hashes[offset : offset + count]
        starts = np.flatnonzero(self.rows[:count] == self.rows[size - 1 :])
        return starts, mix64(hashes[starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    blocks = sliding_uint64(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            blocks[positions] << (8 * np.maximum(0, 8 - remaining)).astype(np.uint64)
        )

    hashes = hash_blocks(starts, lengths) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, counts)
    offsets = 8 * concat_ranges(1, counts)
    tail_hashes = hash_blocks(starts[spans] + offsets, lengths[spans] - offsets)
    np.add.at(
        hashes, spans, mix64(tail_hashes + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    )
    return mix64(hashes)


def as_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table by selecting, ordering and casting ``columns`` to match ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, (pa.Array, pa.ChunkedArray))
            else pa.array(column, field.type)
        )
        for field, column in ((field, columns[field.name]) for field in schema)
    ]
    return pa.Table.from_arrays(arrays, schema=schema)


def arrow_schema(schema: StructType | str) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema. Call on the driver, since tasks cannot parse DDL."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def annotate(
    docs: DataFrame,
    compute_columns: Callable[[Texts], Columns],
    output_ddl: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``compute_columns`` to chunks of ``text``, without a shuffle.

    All rows and columns are preserved, except that new columns overwrite existing ones of the same name. Only the
    ``text`` column is sent to Python.
    """
    schema = arrow_schema(output_ddl)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in Texts.of(batch).chunks(chunk_bytes):
                yield as_table(
                    compute_columns(chunk), schema
                ).to_struct_array().combine_chunks()

    # Catalyst would inline a deterministic UDF into every filter on its output, evaluating it twice.
    annotate_udf = arrow_udf(annotate_batches, output_ddl).asNondeterministic()
    temp_col = f"measured_{uuid.uuid4().hex}"
    annotated = docs.withColumn(temp_col, annotate_udf(col("text").cast("binary")))
    return annotated.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)
