"""Shuffle large numbers of small records as compressed batches (parcels).

A Spark row costs about 30 bytes and a microsecond in a shuffle, which is too much for one row per
token. Instead, a task packs all its records for one shard, an int64 matrix indexed by
[field, record], into a single row called a parcel. Each parcel has a ``kind`` that identifies its
record layout, and may expose a few partial ``sums`` for Spark to aggregate.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from latewing.llm.arrays import lengths_to_offsets

_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "kind": pa.string(),
        "sums": pa.list_(pa.float64()),
        "load": pa.binary(),
    }
)
PARCEL_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)
MAX_FAN_OUT = 4_096

_PARCELS_PER_BATCH = 256
_RECORDS_PER_REPACK = 1 << 21
# Most values fit in three bytes. This sentinel marks the rest, which are appended at full width.
_ESCAPE = (1 << 24) - 1
_MIN_BLOCK_BYTES = 1 << 10

type Parcel = dict[str, object]
type Records = np.ndarray | Sequence[np.ndarray]


def pack_records(
    shard: int, kind: str, records: Records, sums: Sequence[float] = ()
) -> Parcel:
    """Serialize records into one row, compressing each byte plane of a field separately."""
    values = np.asarray(records, np.int64).view(np.uint64)
    narrow = np.minimum(values, _ESCAPE).astype("<u4", order="C")
    overflow = values[narrow == _ESCAPE]
    header = np.array([*values.shape, len(overflow)], "<u4").tobytes()
    planes = [field.view(np.uint8)[byte::4] for field in narrow for byte in range(3)]
    planes += [overflow.view(np.uint8)[byte::8] for byte in range(8)]
    stream = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, planes)))
    payload = [header]
    for plane in planes:
        payload.append(stream.compress(plane.copy()))
        if len(plane) >= _MIN_BLOCK_BYTES:
            payload.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    payload = b"".join([*payload, stream.flush()])
    return {
        "shard": shard,
        "kind": kind,
        "sums": list(map(float, sums)),
        "load": payload,
    }


def _unpack_payload(load: pa.Buffer) -> np.ndarray:
    n_fields, n_records, n_overflow = np.frombuffer(load, "<u4", 3).tolist()
    planes = np.frombuffer(zstandard.decompress(load[12:]), np.uint8)
    narrow, overflow = np.split(planes, [3 * n_fields * n_records])
    low, middle, high = narrow.reshape(n_fields, 3, n_records).swapaxes(0, 1)
    narrow = high.astype(np.uint32) << 16 | middle.astype(np.uint16) << 8 | low
    values = narrow.astype(np.int64)
    values[narrow == _ESCAPE] = (
        overflow.reshape(8, n_overflow).T.flatten().view(np.int64)
    )
    return values


def scatter(shards: np.ndarray, kind: str, records: Records) -> Iterator[Parcel]:
    """Partition records into one parcel per target shard, preserving their order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    sizes = np.bincount(shards)
    offsets = lengths_to_offsets(sizes)
    # take() copies the whole of a strided field, so call it once rather than once per shard.
    ordered = [field.take(order) for field in records]
    for shard in np.flatnonzero(sizes).tolist():
        yield pack_records(
            shard,
            kind,
            [field[offsets[shard] : offsets[shard + 1]] for field in ordered],
        )


def to_record_batches(parcels: Iterable[Parcel]) -> Iterator[pa.RecordBatch]:
    for batch in batched(parcels, _PARCELS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch), _ARROW_SCHEMA)


def to_arrow_table(parcels: Iterable[Parcel]) -> pa.Table:
    return pa.Table.from_batches(to_record_batches(parcels), _ARROW_SCHEMA)


class ShardInbox:
    """The parcels received by one shard, grouped by kind."""

    def __init__(self, rows: pa.Table):
        self.shard: int | None = rows["shard"][0].as_py() if len(rows) else None
        self._loads = defaultdict(list)
        for kind, payload in zip(rows["kind"].to_pylist(), rows["load"]):
            self._loads[kind].append(payload.as_buffer())

    def __contains__(self, kind: str) -> bool:
        return bool(self._loads[kind])

    def all(self, kind: str, n_fields: int) -> np.ndarray:
        """Concatenate the records of all parcels of ``kind``. The result may be empty."""
        return np.hstack([np.zeros((n_fields, 0), np.int64), *self.each(kind)])

    def each(self, kind: str) -> Iterator[np.ndarray]:
        return map(_unpack_payload, self._loads[kind])

    def in_portions(self, kind: str, n_records: int) -> Iterator[np.ndarray]:
        """Yield chunks of about ``n_records`` records without splitting a parcel."""
        buffer, size = [], 0
        for records in self.each(kind):
            buffer.append(records)
            if (size := size + records.shape[1]) >= n_records:
                yield np.hstack(buffer)
                buffer, size = [], 0
        if buffer:
            yield np.hstack(buffer)

    def forward(self, kind: str) -> Iterator[Parcel]:
        for payload in self._loads[kind]:
            yield {
                "shard": self.shard,
                "kind": kind,
                "sums": [],
                "load": payload.to_pybytes(),
            }


def shuffle_and_apply(
    parcels: DataFrame, handler: Callable[[ShardInbox], Iterable[Parcel]]
) -> DataFrame:
    """Group parcels by shard, apply ``handler`` to each group, and return the parcels it emits."""
    return parcels.groupBy("shard").applyInArrow(
        lambda rows: to_arrow_table(handler(ShardInbox(rows))), PARCEL_SCHEMA
    )


@dataclass(frozen=True)
class ShuffleRoute:
    """Routing for an all-to-all shuffle of one ``kind`` of records.

    With very many shards, a sender would pack nearly one parcel per record. To avoid this, shards
    are split into ``width`` blocks and senders into ``width`` groups, and an intermediate relay
    repacks the records from one group for one block. This caps the fan-out of every sender and
    relay at ``width``. A ``width`` of None means a direct shuffle without relays.
    """

    kind: str
    width: int | None

    @classmethod
    def to(cls, n_shards: int, kind: str) -> Self:
        """Create a route, direct for up to ``MAX_FAN_OUT`` shards and relayed above that.

        Both deliver the same records.
        """
        return cls(
            kind, math.isqrt(n_shards - 1) + 1 if n_shards > MAX_FAN_OUT else None
        )

    def send(
        self, sender: int, shards: np.ndarray, records: Records
    ) -> Iterator[Parcel]:
        if self.width is None:
            return scatter(shards, self.kind, records)
        # Assign blocks diagonally to spread a hot row or column of the shard grid across them.
        grid_rows = shards // self.width
        relays = sender % self.width * self.width + (shards + grid_rows) % self.width
        return scatter(relays, self.kind, [*records, grid_rows])

    def arrivals(self, sent_df: DataFrame) -> DataFrame:
        """Return parcels keyed by their destination shard, running the relay stage if needed."""
        return (
            sent_df if self.width is None else shuffle_and_apply(sent_df, self.repack)
        )

    def repack(self, relay: ShardInbox) -> Iterator[Parcel]:
        for *records, grid_rows in relay.in_portions(self.kind, _RECORDS_PER_REPACK):
            shards = grid_rows * self.width + (relay.shard - grid_rows) % self.width
            yield from scatter(shards, self.kind, records)
