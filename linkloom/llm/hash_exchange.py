"""Check whether each hash in a block of documents also occurs in another block.

Hashes are shuffled as packed arrays, one packet per block and hash range, and responses use one bit
per hash. A block writes to at most ``FAN_OUT`` ranges, which keeps packets large. If that leaves a
range too large for one task, intermediate relays merge the packets of many blocks and partition
the range further. Each merge also deduplicates, so a hash found in every block causes no task skew.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.llm.batches import ddl_to_arrow_schema
from linkloom.llm.spans import lengths_to_offsets, concat_ranges, duplicate_mask

# One packet per sender carries its ``memo`` payload, which is returned unchanged in the response.
PACKETS = "sender long, bucket long, keys binary, holders binary, memo binary"
ANSWERS = "sender long, bucket long, bits binary, n_keys long, memo binary"
FAN_OUT = 1_024


@dataclass(frozen=True)
class HashQuery:
    """Options for a duplicate hash lookup, including the number of hash ranges at each hop.

    With ``by_holder``, every hash has a numeric holder id and only counts as a duplicate if it also
    occurs with a smaller id. Unless ``exact`` is set, the last hop truncates hashes to 32 bits,
    which can cause occasional false positives.
    """

    hops: tuple[int, ...]
    exact: bool
    by_holder: bool

    @property
    def _key_type(self) -> str:
        return "<u8" if self.exact or len(self.hops) > 1 else "<u4"

    def packets(
        self,
        sender: int,
        keys: np.ndarray,
        holders: np.ndarray,
        memo: bytes | None = None,
    ) -> list:
        """Deduplicate and bucket the hashes, and return them as ``PACKETS`` columns."""
        if self.by_holder:
            _, keys, holders = _min_holder_per_hash(keys, holders)
        else:
            keys, holders = np.unique(keys, return_counts=True)[0], holders[:0]
        # Buckets are ranges of the high 32 bits, so truncated keys keep the independent low bits.
        buckets = ((keys >> 32) * np.uint64(self.hops[0]) >> 32).view(np.int64)
        bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        slices = [slice(*bounds) for bounds in pairwise([*bucket_starts, len(keys)])]
        packed = [
            [values[bucket_slice].tobytes() for bucket_slice in slices]
            for values in (keys.astype(self._key_type), holders)
        ]
        memos = [
            memo if i == sender % len(slices) else None for i in range(len(slices))
        ]
        return [np.full(len(slices), sender), buckets[bucket_starts], *packed, memos]

    def unpack(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Decode the packets into concatenated arrays of hashes and holder ids."""
        keys, holders = (
            b"".join(packets[name].to_pylist()) for name in ("keys", "holders")
        )
        return np.frombuffer(keys, self._key_type), np.frombuffer(holders, np.int64)

    def decide(
        self, keys: np.ndarray, holders: np.ndarray, responses: pa.Table | None
    ) -> np.ndarray:
        """Flag each hash that is a duplicate, either locally or according to ``responses``."""
        if self.by_holder:
            codes, _, min_holders = _min_holder_per_hash(keys, holders)
            is_duplicate = min_holders[codes] < holders
        elif responses is None:
            is_duplicate = duplicate_mask(keys, first_too=True)
        else:
            _, codes, counts = np.unique(keys, return_inverse=True, return_counts=True)
            is_duplicate = counts[codes] > 1
        if responses is None:
            return is_duplicate
        responses = responses.sort_by("bucket")
        bitmaps = responses["bits"].to_pylist()
        bits = np.unpackbits(np.frombuffer(b"".join(bitmaps), np.uint8)).view(bool)
        starts = 8 * lengths_to_offsets([len(bitmap) for bitmap in bitmaps])[:-1]
        return (
            is_duplicate
            | bits[concat_ranges(starts, responses["n_keys"].to_numpy())][codes]
        )

    def answers(self, packets: pa.Table, responses: pa.Table | None) -> list:
        """Build the ``ANSWERS`` columns for the given packets."""
        keys, holders = self.unpack(packets)
        is_duplicate = self.decide(keys, holders, responses)
        lengths = [
            len(packed_keys) // keys.itemsize
            for packed_keys in packets["keys"].to_pylist()
        ]
        bitmaps = [
            np.packbits(is_duplicate[start:stop]).tobytes()
            for start, stop in pairwise(lengths_to_offsets(lengths))
        ]
        return [packets["sender"], packets["bucket"], bitmaps, lengths, packets["memo"]]


def plan_hops(n_senders: int) -> tuple[int, ...]:
    """Plan the fewest hops of equal fan-out that yield at least one hash range per sender."""
    n_hops = max(1, math.ceil(math.log(n_senders, FAN_OUT)))
    factor = math.ceil(n_senders ** (1 / n_hops))
    return tuple(factor ** (hop + 1) for hop in range(n_hops))


def lookup_hash_packets(packets: DataFrame, query: HashQuery) -> DataFrame:
    """Run the duplicate lookup and return one ``ANSWERS`` row for each ``PACKETS`` row."""
    packet_schema = ddl_to_arrow_schema(PACKETS)
    answer_schema = ddl_to_arrow_schema(ANSWERS)
    n_ranges = query.hops[0]
    next_query = replace(query, hops=query.hops[1:])

    def resolve_bucket(incoming: pa.Table) -> pa.Table:
        return pa.table(query.answers(incoming, None), schema=answer_schema)

    def forward_packets(incoming: pa.Table) -> pa.Table:
        merged = next_query.packets(
            incoming["relay"][0].as_py(), *query.unpack(incoming)
        )
        return pa.table(merged, schema=packet_schema)

    def merge_responses(incoming: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.table(query.answers(incoming, responses), schema=answer_schema)

    if not next_query.hops:
        return packets.groupBy("bucket").applyInArrow(resolve_bucket, ANSWERS)
    # Senders are numbered so that each run of ``n_ranges`` senders shares one relay per range.
    relayed = packets.withColumn(
        "relay", expr(f"sender - sender % {n_ranges} + bucket")
    )
    responses = lookup_hash_packets(
        relayed.groupBy("relay").applyInArrow(forward_packets, PACKETS), next_query
    )
    cogrouped = relayed.groupBy("relay").cogroup(responses.groupBy("sender"))
    return cogrouped.applyInArrow(merge_responses, ANSWERS)


def _min_holder_per_hash(keys: np.ndarray, holders: np.ndarray) -> tuple:
    """Return the inverse indices, the sorted unique hashes and the minimum holder id of each."""
    codes, unique_keys = pd.factorize(keys, sort=True)
    min_holders = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_holders, codes, holders)
    return codes, unique_keys, min_holders
