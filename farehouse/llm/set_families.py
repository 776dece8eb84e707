"""Families of highly similar shingle sets, delta-encoded against a leader set.

Each member differs from the leader by a few added and removed shingles. Its intersection size with
any set equals the leader's, plus the added shingles in that set, minus the removed shingles in that
set. The cost per member therefore scales with the size of its delta rather than its full set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farehouse.llm.arrays import (
    Batches,
    to_list_array,
    columns_to_numpy,
    counts_to_offsets,
    unpack_binary,
)

FAMILY_SCHEMA = (
    "struct<set_ids: array<long>, copies: array<long>, shingles: array<long>, "
    "in_leader: array<byte>, n_changes: array<int>, changes: array<int>>"
)
_MAX_FAMILY_SHINGLES = 2**19
_UNREACHED = np.iinfo(np.int64).max


class _Member(NamedTuple):
    set_id: int
    copies: int
    changes: np.ndarray


@dataclass(frozen=True)
class Family:
    """A group of distinct sets, leader first, each representing ``copies`` documents.

    ``shingles`` is their sorted union. ``changes`` holds the indices into ``shingles`` at which
    each member differs from the leader, concatenated in member order.
    """

    set_ids: np.ndarray
    copies: np.ndarray
    shingles: np.ndarray
    in_leader: np.ndarray
    n_changes: np.ndarray
    changes: np.ndarray

    @classmethod
    def read(cls, struct: pa.StructScalar) -> "Family":
        """Deserialize a family from a ``FAMILY_SCHEMA`` struct."""
        return cls(*(field.values.to_numpy() for field in struct.values()))

    @classmethod
    def around(cls, leader: np.ndarray, members: list[_Member]) -> "Family":
        """Build a family from the leader's shingles and each member's differing shingles."""
        set_ids, copies, changes = zip(*members)
        changed_shingles = np.concatenate(changes)
        shingles = (
            np.union1d(leader, changed_shingles) if len(changed_shingles) else leader
        )
        in_leader = np.zeros(len(shingles), np.int8)
        in_leader[shingles.searchsorted(leader)] = 1
        n_changes = np.array([*map(len, changes)], np.int32)
        change_indices = shingles.searchsorted(changed_shingles).astype(np.int32)
        return cls(
            np.array(set_ids),
            np.array(copies),
            shingles,
            in_leader,
            n_changes,
            change_indices,
        )

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each member."""
        return self.in_leader.sum() + self._per_member(self._signs())

    def overlaps(self, other: "Family") -> np.ndarray:
        """Return the pairwise intersection sizes between members of this family and ``other``."""
        other_indices = np.minimum(
            other.shingles.searchsorted(self.shingles), len(other.shingles) - 1
        )
        is_common = other.shingles[other_indices] == self.shingles
        leader_mask = np.zeros(len(other.shingles), np.int8)
        leader_mask[other_indices[is_common]] = self.in_leader[is_common]
        base_overlap = (leader_mask & other.in_leader).sum()
        leader_overlaps = base_overlap + other._per_member(
            other._signs() * leader_mask[other.changes]
        )

        unique_indices, inverse = np.unique(
            other_indices[self.changes], return_inverse=True
        )
        signs = self._signs() * is_common[self.changes]
        return leader_overlaps + self._per_member(
            signs[:, None] * other._holds(unique_indices)[inverse]
        )

    def links(self, other: "Family | None", least: Fraction) -> pa.RecordBatch:
        """Return the sets linked across the two families, or within this one if ``other`` is None.

        Sets are linked when their Jaccard similarity meets the threshold ``least``. For each set,
        ``n_links`` counts its linked documents and ``root`` is the minimum set id in the connected
        component formed by these links.
        """
        target = other or self
        overlaps = self.overlaps(target)
        union_sizes = self.sizes()[:, None] + target.sizes() - overlaps
        adjacency = overlaps * least.denominator >= union_sizes * least.numerator
        roots, other_roots = _min_component_ids(adjacency, self.set_ids, target.set_ids)
        link_stats = np.array([self.set_ids, roots, adjacency @ target.copies])
        if other:
            link_stats = np.hstack(
                [link_stats, [other.set_ids, other_roots, self.copies @ adjacency]]
            )
        else:
            link_stats[2] -= self.copies
        return pa.record_batch(
            list(link_stats[:, link_stats[2] > 0]), ["set_id", "root", "n_links"]
        )

    def index_entries(
        self, shared_shingles: pa.RecordBatch, least: Fraction
    ) -> pa.RecordBatch:
        """Build a prefix-filter index entry for each shared shingle in any member's prefix.

        ``shared_shingles`` holds the shingles that also occur in other families, with their
        frequencies in ``holders``. Shingles are ordered rarest first, so those unique to this
        family precede the shared ones. An entry summarizes all members with that shingle in their
        prefix: it has their minimum ``size`` and a ``position`` such that ``size - position`` is
        their maximum number of remaining shingles, including this one.
        """
        shared_shingles = shared_shingles.sort_by(
            [("holders", "ascending"), ("shingle", "ascending")]
        )
        shingles, frequencies = columns_to_numpy(shared_shingles, "shingle", "holders")
        membership = self._holds(self.shingles.searchsorted(shingles))
        sizes = self.sizes()
        min_size = np.full(len(shingles), _UNREACHED)
        max_remaining = np.zeros(len(shingles), int)
        for member, size in enumerate(sizes.tolist()):
            shingle_indices = np.flatnonzero(membership[:, member])
            min_overlap = -(-size * least.numerator // least.denominator)
            remaining = np.arange(len(shingle_indices), min_overlap - 1, -1)
            prefix = shingle_indices[: len(remaining)]
            min_size[prefix] = np.minimum(min_size[prefix], size)
            max_remaining[prefix] = np.maximum(max_remaining[prefix], remaining)
        entry_indices = np.flatnonzero(max_remaining)
        return pa.record_batch(
            {
                "family": np.full(len(entry_indices), self.set_ids[0]),
                "shingle": shingles[entry_indices],
                "holders": frequencies[entry_indices],
                "size": min_size[entry_indices],
                "position": min_size[entry_indices] - max_remaining[entry_indices],
            }
        )

    def _signs(self) -> np.ndarray:
        return 1 - 2 * self.in_leader[self.changes]

    def _per_member(self, values: np.ndarray) -> np.ndarray:
        """Sum per-change values (scalars or rows) by member."""
        totals = np.zeros((len(self.set_ids), *values.shape[1:]), np.int64)
        offsets = counts_to_offsets(self.n_changes).tolist()
        for member in range(1, len(totals)):
            totals[member] = values[offsets[member] : offsets[member + 1]].sum(axis=0)
        return totals

    def _holds(self, shingle_indices: np.ndarray) -> np.ndarray:
        """Return a 0/1 shingle-by-member matrix for the given distinct ``shingles`` indices."""
        shingle_to_row = np.full(len(self.shingles), -1)
        shingle_to_row[shingle_indices] = np.arange(len(shingle_indices))
        rows = shingle_to_row[self.changes]
        members = np.arange(len(self.set_ids)).repeat(self.n_changes)
        membership = self.in_leader[shingle_indices, None].repeat(
            len(self.set_ids), axis=1
        )
        membership[rows[rows >= 0], members[rows >= 0]] ^= 1
        return membership


def form_families(sets: Batches, size: int) -> Batches:
    """Add each set to the current family if it is similar to the leader, or start a new family."""
    for batch in sets:
        families = list(_iter_families(batch, size))
        fields = {}
        for name in vars(families[0]):
            arrays = [getattr(family, name) for family in families]
            fields[name] = to_list_array(
                np.concatenate(arrays), counts_to_offsets([*map(len, arrays)])
            )
        yield pa.record_batch(
            {
                "family": [family.set_ids[0] for family in families],
                "members": pa.array(
                    [len(family.set_ids) for family in families], pa.int32()
                ),
                "sets": pa.record_batch(fields).to_struct_array(),
            }
        )


def _iter_families(sets: pa.RecordBatch, size: int) -> Iterator[Family]:
    values, offsets = unpack_binary(sets["shingles"], np.int64)
    leader, members = values[:0], []
    for row, (set_id, copies) in enumerate(
        zip(*columns_to_numpy(sets, "set_id", "copies"))
    ):
        shingles = np.sort(values[offsets[row] : offsets[row + 1]])
        changes = np.setxor1d(leader, shingles, assume_unique=True)
        is_full = (
            len(members) == size or len(members) * len(leader) >= _MAX_FAMILY_SHINGLES
        )
        if is_full or len(changes) >= len(leader):
            if members:
                yield Family.around(leader, members)
            leader = shingles
            members = []
            changes = changes[:0]
        members.append(_Member(set_id, copies, changes))
    yield Family.around(leader, members)


def _min_component_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
):
    """Return the minimum id in the connected component of each adjacency matrix row and column."""
    while True:
        column_ids = np.minimum(
            column_ids, np.where(adjacency, row_ids[:, None], _UNREACHED).min(axis=0)
        )
        next_row_ids = np.minimum(
            row_ids, np.where(adjacency, column_ids, _UNREACHED).min(axis=1)
        )
        if (next_row_ids == row_ids).all():
            return row_ids, column_ids
        row_ids = next_row_ids
