"""A multi-stage shuffle for integer key-value pairs, at a few bytes and no Python call per pair.

Pairs are shuffled in compressed *blocks*, one per sender and destination (the ``place`` column). If
every sender wrote to every shard, the blocks of a large corpus would shrink to one pair each. Each
sender therefore writes to at most ``FAN_OUT`` destinations: pairs first go to a range of shards,
where they are merged with those of other senders and repartitioned. Three stages reach a billion
shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tierpay.llm.text import mark_group_starts

FAN_OUT = 1024
PACKED_PAIRS_SCHEMA = "place long, lane long, key_steps binary, values binary"


class KeyValuePairs(NamedTuple):
    keys: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class PairShuffler:
    """Shuffles pairs to their key's shard. At each stage, ``fold`` combines key-sorted pairs."""

    shards: int
    shard_of: Callable[[np.ndarray], np.ndarray]
    fold: Callable[[KeyValuePairs], KeyValuePairs]

    @property
    def spans(self) -> list[int]:
        """The number of shards that one destination covers at each stage."""
        num_stages = max(1, math.ceil(math.log(self.shards, FAN_OUT)))
        return [
            math.ceil(self.shards ** (1 / num_stages)) ** level
            for level in reversed(range(num_stages))
        ]

    def send(self, pairs: KeyValuePairs, sender: int, stage: int = 0) -> pa.Table:
        """Combine pairs and pack them into one compressed block per destination.

        The ``lane`` column is a salt with one value per shard of the destination, assigned to
        senders round-robin. Each salted group therefore holds about one shard's worth of data, and
        a retried task writes to the same groups.
        """
        span, (keys, values) = self.spans[stage], self._folded(pairs)
        destinations = self.shard_of(keys) // span
        # A sender's destinations are consecutive, so their low bits are unique and fast to sort.
        order = np.argsort(destinations.astype(np.uint16), kind="stable")
        group_starts = np.flatnonzero(mark_group_starts(destinations[order]))
        groups = np.split(order, group_starts)[1:]
        return pa.table(
            {
                "place": destinations[order[group_starts]],
                "lane": np.full(len(groups), sender % span),
                "key_steps": _compress_arrays(
                    np.diff(keys[indices], prepend=0) for indices in groups
                ),
                "values": _compress_arrays(values[indices] for indices in groups),
            }
        )

    def deliver(
        self,
        blocks: DataFrame,
        finalize: Callable[[KeyValuePairs, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run the shuffle and apply ``finalize`` to each shard's combined pairs and shard id."""

        def make_forwarder(stage: int) -> Callable[[pa.Table], pa.Table]:
            return lambda group: self.send(
                unpack_pairs(group), group["lane"][0].as_py(), stage
            )

        def finalize_shard(shard: pa.Table) -> pa.Table:
            return finalize(
                self._folded(unpack_pairs(shard)), shard["place"][0].as_py()
            )

        for stage in range(1, len(self.spans)):
            blocks = blocks.groupBy("place", "lane").applyInArrow(
                make_forwarder(stage), PACKED_PAIRS_SCHEMA
            )
        return blocks.groupBy("place").applyInArrow(finalize_shard, schema)

    def _folded(self, pairs: KeyValuePairs) -> KeyValuePairs:
        order = _fast_argsort(pairs.keys)
        return self.fold(KeyValuePairs(pairs.keys[order], pairs.values[order]))


def unpack_pairs(blocks: pa.Table) -> KeyValuePairs:
    keys = [deltas.cumsum() for deltas in _decompress_arrays(blocks["key_steps"])]
    return KeyValuePairs(
        np.concatenate(keys), np.concatenate(list(_decompress_arrays(blocks["values"])))
    )


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute ``argsort`` faster by packing each key's high bits and index into one 64-bit word.

    If the keys were truncated to fit, a second, stable sort corrects the order.
    """
    if not len(keys):
        return np.arange(0)
    offsets = (keys - keys.min()).view(np.uint64)
    index_bits = len(keys).bit_length()
    truncated_bits = max(0, int(offsets.max()).bit_length() + index_bits - 64)
    packed = offsets >> truncated_bits << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    order = (np.sort(packed) & (1 << index_bits) - 1).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if truncated_bits else order


def _compress_arrays(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Compress 64-bit integer arrays, split into byte planes because the high bytes repeat."""
    compress = zstandard.ZstdCompressor(level=1).compress
    byte_planes = (array.view(np.uint8).reshape(-1, 8).T.copy() for array in arrays)
    return pa.array(map(compress, byte_planes), pa.binary())


def _decompress_arrays(packed: pa.ChunkedArray) -> Iterator[np.ndarray]:
    for byte_planes in map(zstandard.ZstdDecompressor().decompress, packed.to_pylist()):
        yield np.stack(np.frombuffer(byte_planes, np.uint8).reshape(8, -1), 1).view(
            np.int64
        ).ravel()
