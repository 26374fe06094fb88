"""Non-recursive suffix array construction by grouping on Lyndon prefixes.

Implements Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array Construction"
(2016). A suffix's Lyndon prefix extends to the start of the next smaller suffix. The first phase
groups suffixes by Lyndon prefix, in descending group order. The second sorts each group by what
follows that prefix, in ascending group order. To vectorize with NumPy, both phases process as
many consecutive independent groups as possible in each step.
"""

import numpy as np

from floorpulse.llm.batches import sizes_to_offsets, run_starts

_MIN_SEARCH_DISTANCE = 32


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes, in lexicographic order."""
    grouping = _LyndonGrouping(text)
    grouping.descend()
    return grouping.ascend()[1:]


class _LyndonGrouping:
    """Ordered groups of suffixes, with a circular linked list of the suffixes in text order.

    The empty suffix sorts first and is the list's sentinel. A group is a range of ``order``,
    identified by its start index.
    """

    def __init__(self, text: np.ndarray):
        size = len(text) + 1
        starts = 1 + sizes_to_offsets(np.bincount(text, minlength=256))
        self.order = np.append(size - 1, np.argsort(text, kind="stable"))
        self.slot = np.empty(size, np.int64)
        self.slot[self.order] = np.arange(size)
        self.group = np.append(starts[text], 0)
        self.group_end = np.ones(size, np.int32)
        alphabet = np.flatnonzero(np.diff(starts))
        self.group_end[starts[alphabet]] = starts[alphabet + 1]
        # Circular linked list of unprocessed suffixes. Greater suffixes are unlinked first, so when
        # a suffix is processed, its neighbours are its previous and next smaller (or equal) ones.
        self.previous = np.roll(np.arange(size), 1)
        self.next = np.roll(np.arange(size), -1)
        self.repeats = np.zeros(size, np.int32)

    def descend(self) -> None:
        """Refine groups in descending order until each holds the suffixes of one Lyndon prefix.

        Each suffix then consists of that prefix, ``repeats`` more copies, and the suffix ``next``.
        """
        end = len(self.order)
        search_distance = _MIN_SEARCH_DISTANCE
        while end > 1:
            start = self._independent_from(end, search_distance)
            self._append_to_parents(np.sort(self.order[start:end]))
            end, search_distance = start, max(
                2 * (end - start), search_distance // 2, _MIN_SEARCH_DISTANCE
            )

    def ascend(self) -> np.ndarray:
        """Sort each group by ``repeats`` and the rank of ``next``, and return the full order."""
        size, rank = len(self.order), self.slot
        is_unsorted = self.group_end[self.group] - self.group > 1
        slots = np.flatnonzero(is_unsorted[self.order])
        members = self.order[slots]
        groups = self.group[members]
        successors = self.next[members]
        max_dependency = np.maximum.accumulate(
            np.where(is_unsorted[successors], self.group[successors], 0)
        )
        keys = (groups + self.repeats[members]) * size
        start = 0
        while start < len(members):
            blocked = max_dependency.searchsorted(groups[start])
            end = (
                groups.searchsorted(groups[blocked])
                if blocked < len(members)
                else blocked
            )
            batch = slice(start, end)
            sorted_members = members[batch][
                (keys[batch] + rank[successors[batch]]).argsort()
            ]
            self.order[slots[batch]], rank[sorted_members] = (
                sorted_members,
                slots[batch],
            )
            start = end
        return self.order

    def _independent_from(self, end: int, search_distance: int) -> int:
        """Return the start index of the consecutive independent groups that end at ``end``.

        Groups are independent if no two of them are adjacent in the linked list.
        """
        start = self.group[self.order[max(end - search_distance, 1)]]
        members = self.order[start:end]
        groups = self.group[members]
        prev_groups = self.group[self.previous[members]]
        highest_dependent = np.minimum(groups, prev_groups)[groups != prev_groups].max()
        return int(max(start, self.group_end[highest_dependent]))

    def _append_to_parents(self, members: np.ndarray) -> None:
        """Unlink runs of processed suffixes and append each run to its parent's prefix."""
        groups = self.group[members]
        predecessors = self.previous[members]
        is_head = self.group[predecessors] != groups
        heads = is_head.nonzero()[0]
        run = is_head.cumsum() - 1
        tails = np.append(heads[1:], len(members)) - 1
        parents = predecessors[heads]
        successors = self.next[members[tails]]
        self.next[members] = successors[run]
        self.repeats[members] = tails[run] - np.arange(len(members))
        self.next[parents], self.previous[successors] = successors, parents
        # A run is never longer than its group, so this key sorts by group, then by run length.
        self._split_off(parents, groups[heads] + tails - heads)

    def _split_off(self, parents: np.ndarray, extensions: np.ndarray) -> None:
        """Move ``parents`` to the end of their groups, creating a new group for each extension."""
        keys = self.group[parents] * len(self.order) + extensions
        sort_idx = keys.argsort()
        parents, keys = parents[sort_idx], keys[sort_idx]
        old_groups = self.group[parents]
        index = np.arange(len(parents))
        starts, ends = _run_bounds(old_groups)
        targets = self.group_end[old_groups] - ends + index
        split_points = targets[starts]

        # Swap displaced suffixes into the vacated slots; both arrays are sorted by group.
        sources = self.slot[parents]
        target_suffixes = self.order[targets]
        self.slot[parents] = -1
        displaced = target_suffixes[self.slot[target_suffixes] >= 0]
        vacated = sources[sources < split_points]
        self.order[vacated], self.slot[displaced] = displaced, vacated
        self.order[targets], self.slot[parents] = parents, targets

        starts, ends = _run_bounds(keys)
        self.group_end[old_groups] = split_points
        self.group[parents] = new_groups = targets[starts]
        self.group_end[new_groups] = new_groups + ends - starts


def _run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end index of the run of equal values containing each element."""
    starts = run_starts(values)
    ends = np.append(starts[1:], len(values))
    return starts.repeat(ends - starts), ends.repeat(ends - starts)
