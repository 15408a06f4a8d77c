"""Size-balanced sharding over fixed virtual slots, using only built-in SQL functions.

Each record is hashed to one of a few thousand slots and never changes slot. A small persisted map assigns
slots to shards. Rebalancing, or changing the number of shards, updates a few entries and saves them as a
new version, so only records in those slots move and older layouts remain reproducible. The hash key is
``doc_id``, so duplicate texts are distributed like any other records; records with a null id are hashed by
text. A record's size is the UTF-8 byte length of its text plus one byte for the separator.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.frames import array_literal, literal_table, checkpoint_step

VIRTUAL_SLOTS = 4096
TOLERANCE = 0.01

_MAP_FIELDS = "virtual_slot int, shard int, n_bytes bigint"
# A slot whose row count exceeds this multiple of the mean is salted into several window partitions (lanes).
_SLOTS_PER_LANE = 16


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, with each slot's size in bytes when the version was created."""

    version: int
    shard_of: Sequence[int]
    n_bytes: Sequence[int]

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load ``version`` (the latest by default) from ``folder``, or return ``None`` if it does not exist."""
        try:
            all_versions = spark.read.schema(f"{_MAP_FIELDS}, version int").parquet(
                folder
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        version = version or all_versions.agg(F.max("version")).first()[0]
        rows = sorted(all_versions.filter(F.col("version") == version).collect())
        return (
            cls(version, [row.shard for row in rows], [row.n_bytes for row in rows])
            if rows
            else None
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to ``folder`` as a single file. Existing versions are never overwritten."""
        entries = [
            {"virtual_slot": slot, "shard": shard, "n_bytes": self.n_bytes[slot]}
            for slot, shard in enumerate(self.shard_of)
        ]
        literal_table(spark, entries, _MAP_FIELDS).write.parquet(
            f"{folder}/version={self.version}"
        )


def record_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def rebalance(
    docs: DataFrame,
    folder: str,
    num_shards: int,
    virtual_slots: int = VIRTUAL_SLOTS,
    tolerance: float = TOLERANCE,
) -> SlotMap:
    """Rebalance the slot map in ``folder`` for ``docs`` and return it, saving a new version if any slot moves.

    The first call fixes the slot count, which should be much larger than ``num_shards``. Later calls move
    slots until the largest and smallest shards differ by at most ``tolerance`` times the mean shard size,
    or no move reduces the gap. Ties go to the lowest-numbered shard, and slots are assigned round-robin
    for an empty table. Rows with the same id map to the same slot, and therefore the same shard.
    """
    current_map = SlotMap.load(docs.sparkSession, folder)
    num_slots = len(current_map.shard_of) if current_map else virtual_slots
    if not 0 < num_shards <= num_slots:
        raise ValueError(
            f"the number of shards must be between 1 and the {num_slots} virtual slots"
        )
    slot_sizes = _aggregate_by_slot(docs, num_slots, F.sum(record_bytes()))
    assignment = _balance_slots(
        slot_sizes,
        current_map.shard_of if current_map else [num_shards] * num_slots,
        num_shards,
        tolerance,
    )
    if current_map and assignment == current_map.shard_of:
        return current_map
    new_map = SlotMap(
        current_map.version + 1 if current_map else 1, assignment, slot_sizes
    )
    new_map.save(docs.sparkSession, folder)
    return new_map


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace the ``virtual_slot`` and ``shard`` columns without a shuffle."""
    slot = _virtual_slot(len(slot_map.shard_of))
    return docs.withColumns(
        {
            "virtual_slot": slot,
            "shard": array_literal(slot_map.shard_of, "array<int>")[slot],
        }
    )


def manifest(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``position`` for every record.

    Positions are zero-based and contiguous within each shard, ordered by slot, id and checksum; duplicate rows
    get distinct positions. Sorting is per slot, never per shard. A skewed slot, such as one with many rows for
    one id, is salted into lanes that are sorted independently. Null text has the checksum of an empty string.
    """
    slot_counts = _aggregate_by_slot(docs, len(slot_map.shard_of), F.count("*"))
    rows_per_lane = _SLOTS_PER_LANE * (sum(slot_counts) // len(slot_counts) + 1)
    lanes_per_slot = [count // rows_per_lane + 1 for count in slot_counts]
    slot = F.col("virtual_slot")
    salt = F.pmod(
        F.monotonically_increasing_id(),
        array_literal(lanes_per_slot, "array<int>")[slot],
    ).cast("int")
    lane = array_literal([0, *accumulate(lanes_per_slot)], "array<int>")[slot] + salt
    records = assign_shards(docs, slot_map).select(
        "doc_id",
        record_bytes().alias("size"),
        _checksum().alias("text_crc32"),
        slot,
        "shard",
        lane.alias("lane"),
    )
    # The salt is nondeterministic, so checkpoint to make the counts and row numbers use the same lane assignment.
    records = checkpoint_step(records, "records")

    lane_counts = dict(records.groupBy("lane").count().collect())
    lane_offsets = []
    shard_counts = dict.fromkeys(slot_map.shard_of, 0)
    lane_to_shard = [
        shard
        for shard, count in zip(slot_map.shard_of, lanes_per_slot, strict=True)
        for _ in range(count)
    ]
    for lane_id, shard in enumerate(lane_to_shard):
        lane_offsets.append(shard_counts[shard])
        shard_counts[shard] += lane_counts.get(lane_id, 0)
    position_in_lane = (
        F.row_number().over(Window.partitionBy("lane").orderBy("doc_id", "text_crc32"))
        - 1
    )
    position = (
        array_literal(lane_offsets, "array<bigint>")[F.col("lane")] + position_in_lane
    )
    return records.withColumn("position", position).drop("lane")


def moved_records(docs: DataFrame, old_map: SlotMap, new_map: SlotMap) -> DataFrame:
    """Return the records whose shard differs between two map versions, with ``old_shard`` and ``shard``."""
    old_shard = array_literal(old_map.shard_of, "array<int>")[F.col("virtual_slot")]
    return (
        assign_shards(docs, new_map)
        .withColumn("old_shard", old_shard)
        .filter(F.col("old_shard") != F.col("shard"))
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write Parquet partitioned by ``shard`` to a new ``path``, splitting shards and skewed slots across tasks."""
    sharded = assign_shards(docs, slot_map).hint("rebalance", "virtual_slot")
    sharded.sortWithinPartitions(
        "shard", "virtual_slot", "doc_id", _checksum()
    ).write.partitionBy("shard").parquet(path)


def _virtual_slot(num_slots: int) -> Column:
    return F.pmod(
        F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), "text")), F.lit(num_slots)
    ).cast("int")


def _checksum() -> Column:
    return F.crc32(F.coalesce("text", F.lit("")).cast("binary"))


def _aggregate_by_slot(docs: DataFrame, num_slots: int, agg_expr: Column) -> list[int]:
    totals = dict(docs.groupBy(_virtual_slot(num_slots)).agg(agg_expr).collect())
    return [totals.get(slot, 0) for slot in range(num_slots)]


def _balance_slots(
    slot_sizes: Sequence[int],
    old_assignment: Sequence[int],
    num_shards: int,
    tolerance: float,
) -> list[int]:
    """Assign slots without a valid shard to the least-loaded shard, largest first, then balance the shard sizes."""
    assignment = list(old_assignment)
    loads = [0] * num_shards
    slots_by_shard = [[] for _ in range(num_shards)]

    def assign_slot(slot: int, shard: int) -> None:
        assignment[slot] = shard
        loads[shard] += slot_sizes[slot]
        insort(slots_by_shard[shard], (slot_sizes[slot], slot))

    def find_least_loaded_shard() -> int:
        return loads.index(min(loads))

    for slot in sorted(
        range(len(old_assignment)),
        key=lambda slot: (old_assignment[slot] >= num_shards, -slot_sizes[slot]),
    ):
        if old_assignment[slot] < num_shards:
            assign_slot(slot, old_assignment[slot])
        else:
            assign_slot(
                slot,
                find_least_loaded_shard() if slot_sizes[slot] else slot % num_shards,
            )

    mean_load = sum(loads) / num_shards
    while (gap := max(loads) - min(loads)) > tolerance * mean_load:
        source_shard = loads.index(max(loads))
        # Move the largest slot that takes neither shard past the mean, falling back to the smallest non-empty slot.
        best_fit_index = (
            bisect_left(
                slots_by_shard[source_shard],
                (min(max(loads) - mean_load, mean_load - min(loads)) + 1,),
            )
            - 1
        )
        size, slot = slots_by_shard[source_shard][
            max(best_fit_index, bisect_left(slots_by_shard[source_shard], (1,)))
        ]
        if size >= gap:
            break
        assign_slot(slot, find_least_loaded_shard())
        slots_by_shard[source_shard].remove((size, slot))
        loads[source_shard] -= size
    return assignment
