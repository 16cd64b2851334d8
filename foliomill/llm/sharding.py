"""Sharding with a fixed number of virtual slots.

A record's key always hashes to the same one of thousands of slots. Only the small slot-to-shard map
changes. It is planned from the byte size of each slot, versioned, and updated incrementally when
the data drifts or shards are added or removed, which limits data movement.
"""

import heapq
import json
import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foliomill.llm.columns import constant_array, text_or_empty
from foliomill.operators.frames import (
    hashable_columns,
    create_literal_df,
    unique_column_name,
)
from foliomill.session import get_parallelism
from foliomill.sources import filesystem
from foliomill.sources.versions import Versions

# A task must be able to hold one slot, so use about one slot per 100 MB of expected data.
DEFAULT_SLOTS = 4096
# Caps the size of the slot map, which is held on the driver and broadcast.
MAX_SLOTS = 2**20
# Slots with at most this many rows are never split by salting.
ROWS_PER_TASK = 10_000

_MAP_FILE = "slots.json"


@dataclass(frozen=True)
class SlotMap:
    """An assignment of each virtual slot to one of ``n_shards`` shards."""

    n_shards: int
    shard_of: tuple[int, ...]

    @classmethod
    def plan(cls, slot_bytes: Sequence[int], n_shards: int) -> "SlotMap":
        """Build an initial map by assigning slots, largest first, to the least loaded shard."""
        return cls(0, (0,) * len(slot_bytes)).rebalanced(slot_bytes, n_shards)

    def rebalanced(
        self,
        slot_bytes: Sequence[int],
        n_shards: int | None = None,
        tolerance: float = 0.01,
    ) -> "SlotMap":
        """Return a copy of this map rebalanced for new slot sizes or a new shard count.

        Slots from removed shards are reassigned first. Slots then move one at a time from the most
        to the least loaded shard, until the two differ by at most ``tolerance`` times the mean
        shard size or no move reduces the difference.
        """
        n_shards = self.n_shards if n_shards is None else n_shards
        if len(slot_bytes) != len(self.shard_of) or not 0 < n_shards <= len(slot_bytes):
            raise ValueError(
                "the number of slots is fixed, and each shard needs one at least"
            )
        # Give empty slots a tiny nonzero weight so they are spread evenly for future records.
        weights = [size * len(slot_bytes) + 1 for size in slot_bytes]
        slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
        unassigned = []
        for entry in sorted(zip(weights, range(len(weights)))):
            shard = self.shard_of[entry[1]]
            (
                slots_by_shard[shard]
                if shard < min(n_shards, self.n_shards)
                else unassigned
            ).append(entry)
        _distribute_unassigned_slots(unassigned, slots_by_shard)
        _rebalance_shards(slots_by_shard, tolerance * sum(weights) / n_shards)
        assignments = {
            slot: shard
            for shard, entries in enumerate(slots_by_shard)
            for _, slot in entries
        }
        return SlotMap(
            n_shards, tuple(assignments[slot] for slot in range(len(weights)))
        )

    def moved_slots(self, previous: "SlotMap") -> list[int]:
        """Return the slots whose shard assignment differs from the ``previous`` map."""
        pairs = enumerate(zip(previous.shard_of, self.shard_of, strict=True))
        return [
            slot for slot, (old_shard, new_shard) in pairs if old_shard != new_shard
        ]


class SlotMapStore:
    """Versioned slot map storage in ``folder``. Readers of an old layout can pin their version."""

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = Versions(spark, folder)

    def publish(self, slot_map: SlotMap) -> int:
        """Store ``slot_map`` as the latest version and return the version number."""
        content = json.dumps(
            {"n_shards": slot_map.n_shards, "shard_of": slot_map.shard_of}
        )
        with self._versions.publishing() as folder:
            filesystem.write_text(
                self._versions.spark, f"{folder}/{_MAP_FILE}", content
            )
        return self._versions.newest()

    def load(self, version: int | None = None) -> SlotMap:
        """Load the slot map for ``version``, defaulting to the latest."""
        resolved_version = self._versions.newest() if version is None else version
        if not self._versions.is_committed(resolved_version):
            raise FileNotFoundError(f"{self._versions.root} has no such slot map")
        path = f"{self._versions.folder(resolved_version)}/{_MAP_FILE}"
        payload = json.loads(filesystem.read_text(self._versions.spark, path))
        return SlotMap(payload["n_shards"], tuple(payload["shard_of"]))

    def rebalance(
        self,
        docs_df: DataFrame,
        n_shards: int,
        n_slots: int = DEFAULT_SLOTS,
        key_col: str = "doc_id",
        text_col: str = "text",
    ) -> int:
        """Rebalance the latest map for the slot sizes in ``docs_df`` and publish the result.

        If no map exists yet, publish an initial one with ``n_slots`` slots.
        """
        if self._versions.newest() < 0:
            return self.publish(
                SlotMap.plan(
                    bytes_per_slot(docs_df, n_slots, key_col, text_col), n_shards
                )
            )
        current_map = self.load()
        slot_bytes = bytes_per_slot(
            docs_df, len(current_map.shard_of), key_col, text_col
        )
        return self.publish(current_map.rebalanced(slot_bytes, n_shards))


def record_size(text_col: str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 for null) plus one byte for the record terminator."""
    return F.octet_length(text_or_empty(text_col)).cast("bigint") + 1


def virtual_slot(key_col: str, n_slots: int) -> Column:
    """Hash a key to its slot. Numeric and string forms of a key map to the same slot."""
    return F.pmod(F.xxhash64(F.col(key_col).cast("string")), F.lit(n_slots)).cast("int")


def bytes_per_slot(
    docs_df: DataFrame,
    n_slots: int = DEFAULT_SLOTS,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> list[int]:
    """Return the total record size in bytes for each slot."""
    if not 0 < n_slots <= MAX_SLOTS:
        raise ValueError(f"there can be 1 to {MAX_SLOTS} slots")
    totals = dict(
        docs_df.groupBy(virtual_slot(key_col, n_slots))
        .agg(F.sum(record_size(text_col)))
        .collect()
    )
    return [totals.get(slot, 0) for slot in range(n_slots)]


def assign_shards(
    docs_df: DataFrame,
    slot_map: SlotMap,
    key_col: str = "doc_id",
    piece_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add or replace ``virtual_slot``, ``shard`` and ``position`` (zero-based within the shard).

    Each shard is ordered by slot and key. A task processes a contiguous range of one shard's slots,
    so a shard can be far larger than a task. Rows with duplicate or null keys are all kept, and
    equal keys share a slot. A skewed slot, whose row count exceeds both ``piece_rows`` and twice
    the mean, is salted with a full-row hash to spread it across tasks and is ordered by salt, then
    key. Empty input produces empty output.
    """
    n_slots = len(slot_map.shard_of)
    df = docs_df.drop("shard", "position").withColumn(
        "virtual_slot", virtual_slot(key_col, n_slots)
    )
    salt_col = unique_column_name(df, "piece")
    offset_col = unique_column_name(df, "first_of_run")
    salt, row_counts = _pieces(df, n_slots, piece_rows)
    ranges = _runs(slot_map, row_counts, get_parallelism(docs_df.sparkSession))
    schema = f"virtual_slot int, {salt_col} bigint, shard int, {offset_col} bigint"
    layout_df = create_literal_df(docs_df.sparkSession, ranges, schema)
    window = Window.partitionBy("shard", offset_col).orderBy(
        "virtual_slot", salt_col, key_col
    )
    return (
        df.withColumn(salt_col, salt)
        .join(F.broadcast(layout_df), ["virtual_slot", salt_col])
        .withColumn("position", F.col(offset_col) + F.row_number().over(window) - 1)
        .drop(salt_col, offset_col)
    )


def write_shards(
    docs_df: DataFrame, slot_map: SlotMap, folder: str, key_col: str = "doc_id"
) -> DataFrame:
    """Assign shards, write to a new ``folder`` partitioned by shard, and read the result back."""
    sharded_df = assign_shards(docs_df, slot_map, key_col)
    sharded_df.write.partitionBy("shard").parquet(folder)
    return docs_df.sparkSession.read.schema(sharded_df.schema).parquet(
        filesystem.escape_glob(folder)
    )


def _pieces(
    df: DataFrame, n_slots: int, piece_rows: int
) -> tuple[Column, list[tuple[int, int, int]]]:
    """Return a salt column that splits skewed slots, and ``(slot, salt, row_count)`` tuples.

    There are fewer than two salt values per slot on average.
    """
    row_counts = dict(df.groupBy("virtual_slot").count().collect())
    max_rows = max(piece_rows, 1, math.ceil(2 * sum(row_counts.values()) / n_slots))
    if max(row_counts.values(), default=0) <= max_rows:
        return F.lit(0), [(slot, 0, count) for slot, count in row_counts.items()]
    salts_per_slot = constant_array(
        math.ceil(row_counts.get(slot, 1) / max_rows) for slot in range(n_slots)
    )
    n_salts = F.get(salts_per_slot, "virtual_slot").cast("bigint")
    salt = F.pmod(F.xxhash64(*hashable_columns(df)), n_salts)
    return salt, df.groupBy("virtual_slot", salt).count().collect()


def _runs(
    slot_map: SlotMap, row_counts: list[tuple[int, int, int]], parallelism: int
) -> list[tuple[int, int, int, int]]:
    """Split shards into task-sized ranges, returning ``(slot, salt, shard, range_start)`` rows."""
    rows_per_range = max(
        1, sum(count for _, _, count in row_counts) // (4 * parallelism)
    )
    offsets = [0] * slot_map.n_shards
    range_starts = [0] * slot_map.n_shards
    ranges = []
    for slot, salt, count in sorted(row_counts):
        shard = slot_map.shard_of[slot]
        if offsets[shard] - range_starts[shard] >= rows_per_range:
            range_starts[shard] = offsets[shard]
        ranges.append((slot, salt, shard, range_starts[shard]))
        offsets[shard] += count
    return ranges


def _load(entries: list[tuple[int, int]]) -> int:
    return sum(weight for weight, _ in entries)


def _distribute_unassigned_slots(
    unassigned: list[tuple[int, int]], slots_by_shard: list[list[tuple[int, int]]]
) -> None:
    load_heap = sorted(
        (_load(entries), shard) for shard, entries in enumerate(slots_by_shard)
    )
    for entry in reversed(unassigned):
        load, shard = load_heap[0]
        slots_by_shard[shard].append(entry)
        heapq.heapreplace(load_heap, (load + entry[0], shard))
    for entries in slots_by_shard:
        entries.sort()


def _rebalance_shards(
    slots_by_shard: list[list[tuple[int, int]]], max_imbalance: float
) -> None:
    shard_loads = sorted(
        (_load(entries), shard) for shard, entries in enumerate(slots_by_shard)
    )
    total_load = sum(load for load, _ in shard_loads)
    while shard_loads[-1][0] - shard_loads[0][0] > max_imbalance:
        mean_load, (min_load, target) = total_load / len(shard_loads), shard_loads[0]
        max_load, source = shard_loads.pop()
        index = _choose_slot_to_move(
            slots_by_shard[source], min(max_load - mean_load, mean_load - min_load)
        )
        weight = slots_by_shard[source][index][0]
        if weight < max_load - min_load:
            insort(slots_by_shard[target], slots_by_shard[source].pop(index))
            del shard_loads[0]
            insort(shard_loads, (min_load + weight, target))
            insort(shard_loads, (max_load - weight, source))
        else:
            # This shard's slots are all too large to move, so exclude it from further rebalancing.
            total_load -= max_load


def _choose_slot_to_move(entries: list[tuple[int, int]], target_weight: float) -> int:
    """Return the index of the largest slot within ``target_weight``.

    Falls back to the smallest non-empty slot.
    """
    first_non_empty = bisect_left(entries, (2, 0)) % len(entries)
    return max(first_non_empty, bisect_left(entries, (target_weight, MAX_SLOTS)) - 1)
