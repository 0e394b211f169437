"""Size-bounded corpus shards, with corpus-wide counts and lookups for each shard's keys.

One row per shingle or byte position would be many times larger than the text, and hot keys would cause severe skew.
Instead, each shard sends its distinct keys in one packed request per key range, and receives packed responses in the
same order. For very large corpora, requests from groups of shards are first pre-aggregated at intermediate reducers
called *hubs*. This avoids many tiny requests and limits how often a task receives the same key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from chatgauge.llm.arrays import slice_by_weight, run_start_mask, sum_by
from chatgauge.llm.scratch import Store
from chatgauge.llm.texts import Columns, Texts, arrow_schema, as_table

_ROW_BITS, _SHARD_BITS = 18, 18
_MAX_TOTAL = np.iinfo(np.uint32).max
_REQUEST_SCHEMA = "shard bigint, key_range bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "shard bigint, key_range bigint, answers binary"

KeyCounter = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding limits: at most ``shard_bytes`` per shard, and about ``fan_in`` shards at most feeding one task.

    The defaults suit corpora of up to a petabyte. Neither setting affects results.
    """

    shard_bytes: int = 4 << 20
    fan_in: int = 1 << 14


def global_row_ids(shard_id: int, n_rows: int) -> np.ndarray:
    """Return globally unique ids for the rows of a shard."""
    return (shard_id << _ROW_BITS) + np.arange(n_rows)


def pack_by_destination(
    values: np.ndarray, destinations: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Pack values already sorted by destination. Return the distinct destinations and a binary payload for each."""
    starts = np.flatnonzero(run_start_mask(destinations))
    return (
        destinations[starts],
        Texts(
            values.view(np.uint8), np.append(starts, len(values)) * values.itemsize
        ).to_arrow(),
    )


def unpack(column: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    """Decode a column of binary payloads into one flat array."""
    return Texts.of(column).data.view(dtype)


def unpack_responses(responses: pa.Table, dtype: type) -> np.ndarray:
    """Decode a shard's responses from ``Shards.totals`` or ``Shards.look_up`` into one value per key, in key order."""
    return unpack(responses.sort_by("key_range")["answers"], dtype)


def assign_key_ranges(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """Assign each 64-bit hash to one of ``n_ranges`` equal-width ranges."""
    return ((keys >> 32) * np.uint64(n_ranges) >> 32).view(np.int64)


def _build_requests(
    sender_id: int, keys: np.ndarray, counts: np.ndarray, n_ranges: int, key_type: type
) -> Columns:
    destinations = assign_key_ranges(keys, n_ranges)
    range_ids, packed_keys = pack_by_destination(keys.astype(key_type), destinations)
    _, packed_counts = pack_by_destination(counts.astype(np.uint32), destinations)
    return {
        "shard": np.full(len(range_ids), sender_id),
        "key_range": range_ids,
        "keys": packed_keys,
        "counts": packed_counts,
    }


def _aggregate_requests(
    requests: pa.Table, key_type: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their total counts, and the index of each requested key among them."""
    keys, inverse = np.unique(unpack(requests["keys"], key_type), return_inverse=True)
    sums = sum_by(
        inverse, unpack(requests["counts"], np.uint32).astype(np.int64), len(keys)
    )
    return keys, np.minimum(sums, _MAX_TOTAL).astype(np.uint32), inverse


def _build_responses(requests: pa.Table, values: np.ndarray) -> pa.Table:
    """Build one response per request, containing its slice of ``values``."""
    packed = Texts(
        values.view(np.uint8),
        Texts.of(requests["counts"]).offsets // 4 * values.itemsize,
    ).to_arrow()
    return requests.select(["shard", "key_range"]).append_column(
        "answers", packed.cast(pa.binary())
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        lengths = Texts.of(batch["text"]).lengths
        row_overhead = (batch.nbytes - int(lengths.sum())) // max(1, len(batch))
        row_sizes = lengths + max(row_overhead, (shard_bytes >> _ROW_BITS) + 1)
        for rows in slice_by_weight(row_sizes, shard_bytes // 16):
            if buffer and buffered_bytes + row_sizes[rows].sum() > shard_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[rows])
            buffered_bytes += row_sizes[rows].sum()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize(content: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        content.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


@dataclass(frozen=True)
class Shards:
    """A materialised table with one row per shard. A shard holds whole documents, sorted by ``doc_id``, nulls last.

    Keys are partitioned into ``key_ranges`` ranges. With multiple hubs, each range is split into ``hubs`` subranges.
    """

    table: DataFrame
    key_ranges: int
    hubs: int

    @classmethod
    def of(cls, docs: DataFrame, store: Store, sharding: ShardingConfig) -> Shards:
        """Split each partition of ``docs`` into shards without a shuffle, so key skew cannot inflate a shard.

        A shard holds at most ``shard_bytes``, or a single oversized document. Materialising the shards fixes their
        contents, so a retried task sees the same rows that its responses were computed for.
        """

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index, rows in enumerate(
                _coalesce_batches(batches, sharding.shard_bytes)
            ):
                if index >> _SHARD_BITS:
                    raise ValueError(
                        "an input partition makes too many shards; raise shard_bytes"
                    )
                shard_id = TaskContext.get().partitionId() << _SHARD_BITS | index
                yield pa.record_batch(
                    {
                        "shard": [shard_id],
                        "content": [_serialize(rows.sort_by("doc_id"))],
                    }
                )

        table = store(docs.mapInArrow(build_shards, "shard bigint, content binary"))
        n_shards = table.count()
        n_hubs = n_shards // sharding.fan_in + 1
        return cls(table, n_shards // (2 * n_hubs) + 1, n_hubs)

    @property
    def hub(self) -> Column:
        """The hub id for a row, derived from the hash of its ``shard`` column."""
        return pmod(xxhash64("shard"), lit(self.hubs))

    def map(
        self, func: Callable[[int, pa.Table], Iterable[Columns]], output_schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard's id and documents, and return the rows it yields."""
        schema = arrow_schema(output_schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_id, content in zip(batch["shard"], batch["content"]):
                    for result in func(shard_id.as_py(), _deserialize(content)):
                        yield from as_table(result, schema).to_batches()

        return self.table.mapInArrow(process_partition, output_schema)

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], Iterable[Columns]],
        output_schema: StructType | str,
    ) -> DataFrame:
        """Like ``map``, but cogroup with ``messages`` on ``shard`` and also pass the matching rows to ``func``."""
        schema = arrow_schema(output_schema)

        def process_shard(shard_row, shard_messages):
            results = func(
                shard_row["shard"][0].as_py(),
                _deserialize(shard_row["content"][0]),
                shard_messages,
            )
            return pa.concat_tables(
                [
                    schema.empty_table(),
                    *(as_table(result, schema) for result in results),
                ]
            )

        messages_by_shard = messages.withColumnRenamed("shard", "addressee").groupBy(
            "addressee"
        )
        return (
            self.table.groupBy("shard")
            .cogroup(messages_by_shard)
            .applyInArrow(process_shard, output_schema)
        )

    def totals(self, count_keys: KeyCounter) -> DataFrame:
        """Return responses with a ``uint32`` upper bound on the corpus-wide count of each key in a shard.

        ``count_keys`` returns a shard's sorted distinct 64-bit hashes and their counts. Only a hash's range and low 32
        bits are compared, so keys occasionally collide and are counted together. A key's total is the same in every
        shard, and a total of one guarantees that the key is unique.
        """

        def sum_counts(requests):
            _, totals, inverse = _aggregate_requests(requests, np.uint32)
            return _build_responses(requests, totals[inverse])

        return self._ask(
            count_keys,
            np.uint32,
            np.uint32,
            lambda grouped: grouped.applyInArrow(sum_counts, _RESPONSE_SCHEMA),
        )

    def look_up(
        self, get_keys: Callable[[pa.Table], np.ndarray], table: DataFrame
    ) -> DataFrame:
        """Return responses with the ``float64`` ``value`` of each key in a shard, from a lookup table of any size.

        ``get_keys`` returns a shard's sorted distinct 64-bit hashes. Each must exist in the bigint ``key`` column.
        """

        def get_keys_with_zero_counts(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            keys = get_keys(docs)
            return keys, np.zeros(len(keys), np.uint32)

        def look_up_values(requests, entries):
            entries = entries.sort_by("key")
            indices = np.searchsorted(
                entries["key"].to_numpy(), unpack(requests["keys"], np.int64)
            )
            return _build_responses(requests, entries["value"].to_numpy()[indices])

        def resolve(grouped: GroupedData) -> DataFrame:
            key_range = shiftright(
                shiftrightunsigned("key", 32) * (self.key_ranges * self.hubs), 32
            ).alias("home")
            entries = table.select(
                key_range, "key", col("value").cast("double")
            ).groupBy("home")
            return grouped.cogroup(entries).applyInArrow(
                look_up_values, _RESPONSE_SCHEMA
            )

        return self._ask(get_keys_with_zero_counts, np.uint64, np.float64, resolve)

    def _ask(
        self,
        count_keys: KeyCounter,
        key_type: type,
        value_type: type,
        resolve: Callable[[GroupedData], DataFrame],
    ) -> DataFrame:
        """Pass requests to ``resolve``, grouped by key range, and return its responses, routing via hubs if needed."""
        n_ranges = self.key_ranges
        n_hubs = self.hubs
        schema = arrow_schema(_REQUEST_SCHEMA)

        def build_shard_requests(shard_id: int, docs: pa.Table) -> Iterator[Columns]:
            yield _build_requests(
                shard_id,
                *count_keys(docs),
                n_ranges,
                key_type if n_hubs == 1 else np.uint64,
            )

        def combine_requests(requests):
            keys, totals, _ = _aggregate_requests(requests, np.uint64)
            return as_table(
                _build_requests(
                    requests["hub"][0].as_py(),
                    keys,
                    totals,
                    n_ranges * n_hubs,
                    key_type,
                ),
                schema,
            )

        def fan_out_responses(requests, responses):
            return _build_responses(
                requests,
                unpack_responses(responses, value_type)[
                    _aggregate_requests(requests, np.uint64)[2]
                ],
            )

        requests = self.map(build_shard_requests, _REQUEST_SCHEMA)
        if n_hubs == 1:
            return resolve(requests.groupBy("key_range"))
        hub_groups = requests.withColumn("hub", self.hub).groupBy("hub", "key_range")
        resolved = resolve(
            hub_groups.applyInArrow(combine_requests, _REQUEST_SCHEMA).groupBy(
                "key_range"
            )
        )
        hub_responses = resolved.selectExpr(
            "shard AS asker",
            f"key_range div {n_hubs} AS wide_range",
            "key_range",
            "answers",
        )
        return hub_groups.cogroup(
            hub_responses.groupBy("asker", "wide_range")
        ).applyInArrow(fan_out_responses, _RESPONSE_SCHEMA)
