"""Pack similar token sets into dictionary-encoded groups and compare the groups by exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Target total token count and target maximum member count per group.
GROUP_TOKENS = 2**18
GROUP_MEMBERS = 2**10

PACKED_GROUP_TYPE = "struct<members: binary, tokens: binary, cells: binary>"
LINKED_SETS_SCHEMA = (
    "doc_id long, text_hash long, root_id long, root_hash long, links long"
)
CLUSTER_MEMBERS_SCHEMA = "doc_id long, text_hash long, family long"

_MEMBER_DTYPE = np.dtype(
    [(name, np.int64) for name in ("doc_id", "text_hash", "copies", "size")]
)
# Counts up to this value are still exact in float32.
_MAX_CELLS_PER_BLOCK = 2**22


class TokenSetGroup(NamedTuple):
    """Dictionary-encoded token sets: ``tokens`` is their sorted union, ``cells`` each member's indices into it."""

    members: np.ndarray
    tokens: np.ndarray
    cells: np.ndarray

    @classmethod
    def unpack(cls, packed: dict[str, bytes]) -> TokenSetGroup:
        """Deserialize a group produced by :func:`pack_groups`."""
        tokens = np.frombuffer(packed["tokens"], np.int64)
        cells = np.frombuffer(packed["cells"], np.min_scalar_type(len(tokens)))
        return cls(np.frombuffer(packed["members"], _MEMBER_DTYPE), tokens, cells)

    def within_reach(self, is_shared: np.ndarray, percent: int) -> UnpackedGroup:
        """Return the members that could meet the threshold, given a mask of the tokens shared with any candidate.

        A member's overlap with the union of its candidates is an upper bound on its overlap with each of them, and
        a match must share at least ``percent`` of the member's own tokens.
        """
        sizes = self.members["size"]
        hits = is_shared[self.cells]
        bounds = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
        qualifies = 100 * bounds >= percent * sizes
        columns = (np.cumsum(is_shared) - 1)[
            self.cells[hits & np.repeat(qualifies, sizes)]
        ]
        return UnpackedGroup(
            self.members[qualifies],
            np.repeat(np.arange(qualifies.sum()), bounds[qualifies]),
            columns,
        )


class UnpackedGroup(NamedTuple):
    """A subset of a group's members, with their binary matrix of shared tokens in sparse coordinate (COO) format."""

    members: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    def block(self, start: int, width: int) -> np.ndarray:
        """Return ``width`` columns of the matrix as a dense block, beginning at column ``start``."""
        in_block = (self.columns >= start) & (self.columns < start + width)
        block = np.zeros((len(self.members), width), np.float32)
        block[self.rows[in_block], self.columns[in_block] - start] = 1
        return block


def pack_groups(groups: pa.Array) -> pa.Array:
    """Serialize lists of (``doc_id``, ``text_hash``, ``copies``, ``tokens``) as ``PACKED_GROUP_TYPE`` structs."""
    packed = []
    for group in groups.to_pylist():
        sets = sorted({tuple(member.values()) for member in group})
        members = np.array(
            [(*member, len(tokens) // 8) for *member, tokens in sets], _MEMBER_DTYPE
        )
        union, cells = np.unique(
            np.frombuffer(b"".join(row[-1] for row in sets), np.int64),
            return_inverse=True,
        )
        packed.append(
            (
                members.tobytes(),
                union.tobytes(),
                cells.astype(np.min_scalar_type(len(union))).tobytes(),
            )
        )
    return pa.array(
        packed, pa.struct([(name, pa.binary()) for name in TokenSetGroup._fields])
    )


def compare_groups(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Find all matches between each ``left`` and ``right`` group, or within ``left`` if ``right`` is null.

    Individual pairs are not emitted. Each matched set gets one ``LINKED_SETS_SCHEMA`` row per comparison, holding the
    minimum set of its connected component and its count of matching documents, both local to that comparison.
    """
    for batch in batches:
        blocks = []
        for left, right in zip(batch["left"].to_pylist(), batch["right"].to_pylist()):
            blocks += _compare_groups(
                TokenSetGroup.unpack(left),
                right and TokenSetGroup.unpack(right),
                percent,
            )
        yield _to_record_batch(blocks, LINKED_SETS_SCHEMA)


def group_cores(groups: pa.Array) -> pa.Array:
    """Return each packed group's core: the tokens present in at least half of its members."""
    cores = []
    for group in map(TokenSetGroup.unpack, groups.to_pylist()):
        cores.append(
            group.tokens[2 * np.bincount(group.cells) >= len(group.members)].tobytes()
        )
    return pa.array(cores, pa.binary())


def clique_members(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``CLUSTER_MEMBERS_SCHEMA`` rows for the sets in each ``packed`` group that are close to the row's ``core``.

    Two sets match when (100 + percent) * overlap >= percent * (size + other size). If they contain a and b of a core's
    c tokens, their overlap is at least a + b - c. A set is close when it satisfies its own half of that inequality, so
    any two sets that are close to the same core are guaranteed to match.
    """
    for batch in batches:
        blocks = []
        for row in batch.to_pylist():
            group = TokenSetGroup.unpack(row["packed"])
            core = np.frombuffer(row["core"], np.int64)
            sizes = group.members["size"]
            shared = np.add.reduceat(
                np.isin(group.tokens, core)[group.cells],
                np.cumsum(sizes) - sizes,
                dtype=np.int64,
            )
            clique = group.members[
                (100 + percent) * (2 * shared - len(core)) >= 2 * percent * sizes
            ]
            blocks.append(
                np.stack(
                    [
                        clique["doc_id"],
                        clique["text_hash"],
                        np.full(len(clique), row["family"], np.int64),
                    ]
                )
            )
        yield _to_record_batch(blocks, CLUSTER_MEMBERS_SCHEMA)


def _to_record_batch(blocks: list[np.ndarray], schema: str) -> pa.RecordBatch:
    """Concatenate integer blocks into a record batch. Each block has one row per column of ``schema``."""
    names = [column.split()[0] for column in schema.split(",")]
    return pa.record_batch(
        dict(
            zip(
                names,
                np.concatenate([np.empty((len(names), 0), np.int64), *blocks], axis=1),
            )
        )
    )


def _compare_groups(
    left: TokenSetGroup, right: TokenSetGroup | None, percent: int
) -> list[np.ndarray]:
    if right is None:
        queries = candidates = left.within_reach(np.bincount(left.cells) > 1, percent)
    else:
        queries = left.within_reach(_isin_sorted(left.tokens, right.tokens), percent)
        if not len(queries.members):
            return []
        candidates = right.within_reach(
            _isin_sorted(right.tokens, left.tokens), percent
        )
    if not len(candidates.members):
        return []
    overlaps = _count_overlaps(queries, candidates)
    adjacency = 100 * overlaps >= percent * (
        queries.members["size"][:, None] + candidates.members["size"] - overlaps
    )
    members = queries.members
    if right is None:
        np.fill_diagonal(adjacency, False)
    else:
        members = np.concatenate([queries.members, candidates.members])
        cross_edges = adjacency
        adjacency = np.zeros((len(members), len(members)), bool)
        adjacency[: len(cross_edges), len(cross_edges) :] = cross_edges
        adjacency[len(cross_edges) :, : len(cross_edges)] = cross_edges.T
    link_counts = np.einsum("ij,j->i", adjacency, members["copies"])
    roots = members[
        _find_component_roots(
            adjacency, np.lexsort([members["text_hash"], members["doc_id"]])
        )
    ]
    rows = np.stack(
        [
            members["doc_id"],
            members["text_hash"],
            roots["doc_id"],
            roots["text_hash"],
            link_counts,
        ]
    )
    return [rows[:, link_counts > 0]]


def _isin_sorted(tokens: np.ndarray, sorted_tokens: np.ndarray) -> np.ndarray:
    return sorted_tokens.take(sorted_tokens.searchsorted(tokens), mode="clip") == tokens


def _count_overlaps(queries: UnpackedGroup, candidates: UnpackedGroup) -> np.ndarray:
    overlaps = np.zeros((len(queries.members), len(candidates.members)), np.int64)
    num_columns = queries.columns.max() + 1
    step = _MAX_CELLS_PER_BLOCK // max(overlaps.shape)
    for start in range(0, num_columns, step):
        width = min(step, num_columns - start)
        overlaps += (
            queries.block(start, width) @ candidates.block(start, width).T
        ).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each node's root: the node of its connected component that comes first in ``order``."""
    roots = np.full(len(adjacency), -1)
    for seed in order.tolist():
        frontier = [seed] if roots[seed] < 0 else []
        while len(frontier):
            roots[frontier] = seed
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
