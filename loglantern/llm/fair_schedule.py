"""Proportionate-fair (Pfair) scheduling of blocks from multiple sources (Baruah et al., 1996).

Block `j` of a source with weight `w` is released at slot `floor(j / w)` and due before `ceil((j + 1) / w)`.
Each slot is assigned to the released block with the earliest deadline. No deadline is missed, so after any
number of slots every source is less than one block away from its target share.

Each assignment depends on all earlier ones, but slot ranges can still be scheduled in parallel. By the end of
a range, all blocks due by then are scheduled, and blocks due later occupy only the remaining spare slots, of
which there are fewer than sources. Tasks find the spare slots, the driver fills them to derive each range's
initial state, and tasks then schedule the ranges. The result is identical to a sequential pass over all slots.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loglantern.llm.frames import Batches

_SHORTEST_STRETCH = 1 << 16
# Slot ranges are sized so that the number of initial block counts (ranges times sources) stays around this limit.
_MOST_OPENING_COUNTS = 1 << 20
_SLOTS_PER_BATCH = 10_000
_COLUMNS = ["source_no", "turn", "release", "deadline", "slot"]


class FairSchedule:
    """A schedule that gives sources, indexed from 0, their `quotas` of slots in every `period`."""

    def __init__(self, quotas: Sequence[int]):
        self.quotas, self.period = quotas, sum(quotas)

    def release(self, source: int, block: int) -> int:
        """Return the earliest slot in which a block can be scheduled."""
        return block * self.period // self.quotas[source]

    def deadline(self, source: int, block: int) -> int:
        """Return the slot before which a block must be scheduled."""
        return -(-(block + 1) * self.period // self.quotas[source])

    def serve(
        self, initial_counts: Sequence[int], slots: Iterable[int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield `(source, block, release, deadline, slot)` for each of `slots`, which must be in ascending order.

        `initial_counts` is the number of blocks already scheduled per source. Deadline ties go to the lowest source index.
        """
        pending = sorted(
            (self.release(source, block), source, block)
            for source, block in enumerate(initial_counts)
        )
        ready = []
        for slot in slots:
            while pending and pending[0][0] <= slot:
                release, source, block = heapq.heappop(pending)
                heapq.heappush(
                    ready, (self.deadline(source, block), source, block, release)
                )
            deadline, source, block, release = heapq.heappop(ready)
            yield source, block, release, deadline, slot
            heapq.heappush(
                pending, (self.release(source, block + 1), source, block + 1)
            )

    def spare_slots(self, slot_range: range) -> list[int]:
        """Return the slots left unused by blocks due by the end of the range; slots before the range are placeholders."""
        due_counts = self._due(slot_range.stop)
        prior_counts = [
            min(-(-quota * slot_range.start // self.period), count)
            for quota, count in zip(self.quotas, due_counts)
        ]
        releases = [
            map(partial(self.release, source), range(*bounds))
            for source, bounds in enumerate(zip(prior_counts, due_counts))
        ]
        spare_slots = []
        for num_released, next_release in enumerate(
            heapq.merge(*releases, [slot_range.stop]), sum(prior_counts)
        ):
            spare_slots += range(num_released + len(spare_slots), next_release)
        return spare_slots

    def served_after(
        self,
        slot_range: range,
        initial_counts: Sequence[int],
        spare_slots: Sequence[int],
    ) -> list[int]:
        """Return each source's scheduled block count at the end of a range, given its initial counts and spare slots."""
        due_counts = self._due(slot_range.stop)
        final_counts = list(map(max, initial_counts, due_counts))
        for source, *_ in self.serve(
            tuple(final_counts), spare_slots[sum(final_counts) - sum(due_counts) :]
        ):
            final_counts[source] += 1
        return final_counts

    def table(self, spark: SparkSession, num_slots: int) -> DataFrame:
        """Return the first `num_slots` slots as `(source_no, turn, release, deadline, slot)`; `turn` indexes a source's blocks."""
        range_size = max(
            _SHORTEST_STRETCH, num_slots * len(self.quotas) // _MOST_OPENING_COUNTS
        )
        slot_ranges = [
            range(start, min(start + range_size, num_slots))
            for start in range(0, num_slots, range_size)
        ]
        range_ids_df = spark.range(
            len(slot_ranges), numPartitions=max(len(slot_ranges), 1)
        )
        initial_counts = [[0] * len(self.quotas)]

        def find_spare_slots(batches: Batches) -> Batches:
            for batch in batches:
                spare_slots = [
                    self.spare_slots(slot_ranges[range_id])
                    for range_id in batch["id"].to_pylist()
                ]
                yield batch.append_column(
                    "spare", pa.array(spare_slots, pa.list_(pa.int64()))
                )

        def schedule_ranges(batches: Batches) -> Batches:
            for range_id in (
                range_id for batch in batches for range_id in batch["id"].to_pylist()
            ):
                for rows in batched(
                    self.serve(initial_counts[range_id], slot_ranges[range_id]),
                    _SLOTS_PER_BATCH,
                ):
                    yield pa.record_batch(
                        [pa.array(column, pa.int64()) for column in zip(*rows)],
                        _COLUMNS,
                    )

        if len(slot_ranges) > 1:
            for range_id, spare_slots in sorted(
                range_ids_df.mapInArrow(
                    find_spare_slots, "id long, spare array<long>"
                ).collect()
            ):
                initial_counts.append(
                    self.served_after(
                        slot_ranges[range_id], initial_counts[-1], spare_slots
                    )
                )
        return range_ids_df.mapInArrow(
            schedule_ranges, ", ".join(f"{name} long" for name in _COLUMNS)
        )

    def _due(self, slot: int) -> list[int]:
        return [quota * slot // self.period for quota in self.quotas]
