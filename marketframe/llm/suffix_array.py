"""Non-recursive suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", 2016).

The first phase groups suffixes by Lyndon prefix, which is the text up to the next smaller suffix.
Suffixes are initially grouped by first byte, and groups are processed in descending order. By the time
a group is processed, its prefix is complete. That prefix is appended to the prefixes of its members'
previous smaller suffixes, which move into new, higher groups. The second phase processes the groups
in ascending order and sorts each by the suffixes that follow its prefix.

Both phases are sequential within a text, so the work is vectorized across texts: each NumPy call
processes one group per text.
"""

from typing import NamedTuple

import numpy as np

from marketframe.llm.arrays import lengths_to_offsets, concat_ranges, find_runs


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the suffix arrays of the texts concatenated in `data`, in text order, as offsets into `data`."""
    # Insert a sentinel smaller than any byte before each text and after the last one.
    sentinel_positions = lengths_to_offsets(lengths + 1)
    symbols = np.insert(data.astype(np.int16), lengths_to_offsets(lengths), -1)
    text_ids = np.arange(len(sentinel_positions)).repeat(np.append(lengths + 1, 1))

    groups = _SuffixGroups(text_ids * 257 + symbols)
    batches = groups.complete_prefixes(
        sentinel_positions[:-1] + 1, sentinel_positions[1:]
    )

    order = groups.order
    ranks = np.zeros(len(symbols), np.int64)
    for batch in reversed(batches):
        members = batch.members[
            np.argsort(batch.tiers * len(ranks) + ranks[batch.followers])
        ]
        order[batch.slots], ranks[members] = members, batch.slots
    return np.delete(order - text_ids - 1, sentinel_positions)


class _GroupBatch(NamedTuple):
    """A batch holding one finalized group per text.

    Each member suffix consists of one or more repetitions of its prefix, then a suffix from a lower group
    (`followers`). `tiers` is the primary sort key: the group's first slot plus the number of extra repetitions.
    """

    slots: np.ndarray
    members: np.ndarray
    tiers: np.ndarray
    followers: np.ndarray


class _SuffixGroups:
    """Suffixes partitioned into ordered groups. Each is a range of slots in `order`, identified by its first slot."""

    def __init__(self, keys: np.ndarray) -> None:
        size = len(keys)
        self.order = np.argsort(keys)
        self.slot_of, self.group_of, self.end_of = np.empty((3, size), np.int64)
        self.slot_of[self.order] = np.arange(size)
        self._form(self.order, np.arange(size), keys[self.order])

    def complete_prefixes(
        self, start_slots: np.ndarray, end_slots: np.ndarray
    ) -> list[_GroupBatch]:
        """Finalize the groups in each text's slot range `[start, end)`, in descending order."""
        # Unprocessed suffixes form a doubly linked list in text order. They are all in lower groups,
        # so a member's list neighbors are its previous and next smaller suffixes.
        prev_links, next_links = np.arange(len(self.order)) + [[-1], [1]]
        batches = []
        while (is_active := end_slots > start_slots).any():
            start_slots = start_slots[is_active]
            end_slots = end_slots[is_active]
            groups = self.group_of[self.order[end_slots - 1]]
            sizes = end_slots - groups
            slots = concat_ranges(groups, sizes)
            members = np.sort(self.order[slots])

            # Consecutive members are repetitions of the prefix and share both pointers.
            predecessors = prev_links[members]
            run_starts = np.concatenate(
                [[True], predecessors[1:] != members[:-1], [True]]
            ).nonzero()[0]
            run_starts, run_ends = run_starts[:-1], run_starts[1:] - 1
            repeat_counts = run_ends - run_starts + 1
            parents = predecessors[run_starts]
            successors = next_links[members[run_ends]]
            next_links[parents], prev_links[successors] = successors, parents

            tiers = (
                groups.repeat(sizes)
                + run_ends.repeat(repeat_counts)
                - np.arange(len(members))
            )
            batches.append(
                _GroupBatch(slots, members, tiers, successors.repeat(repeat_counts))
            )
            self._promote(parents, repeat_counts)
            end_slots = groups
        return batches

    def _promote(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Split suffixes into new groups at the end of their current ones, in ascending order of repeat count."""
        keys = self.group_of[suffixes] * len(self.order) + repeat_counts
        sort_order = keys.argsort()
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        old_groups = self.group_of[suffixes]
        old_slots = self.slot_of[suffixes]
        run_starts, n_promoted = find_runs(old_groups)
        ends = self.end_of[old_groups[run_starts]] - n_promoted
        self.end_of[old_groups[run_starts]] = ends
        slots = concat_ranges(ends, n_promoted)

        self.group_of[suffixes] = -1
        existing_suffixes = self.order[slots]
        displaced = existing_suffixes[self.group_of[existing_suffixes] >= 0]
        free_slots = old_slots[old_slots < ends.repeat(n_promoted)]
        self.order[free_slots], self.slot_of[displaced] = displaced, free_slots
        self.order[slots], self.slot_of[suffixes] = suffixes, slots
        self._form(suffixes, slots, keys)

    def _form(self, suffixes: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> None:
        """Create one group for each run of equal keys."""
        run_starts, sizes = find_runs(keys)
        groups = slots[run_starts]
        self.group_of[suffixes], self.end_of[groups] = (
            groups.repeat(sizes),
            groups + sizes,
        )
