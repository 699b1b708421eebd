"""Hamming-distance self-join of 64-bit fingerprints, using pairwise traversal of trie nodes.

The traversal descends two nodes together, counts their differing bits, and prunes the pair as soon
as the count exceeds the maximum distance. Spark traverses the top of the trie, where a node pair is
a group of rows. Once a pair is small enough, a single task finishes it.

Almost no pairs can be pruned near the root, so the bits are split into ``max_distance + 1`` blocks.
Two matching fingerprints must share at least one block. Each block gets its own trie, which uses
that block as an exact-match prefix. With billions of fingerprints, such a short prefix would leave
every node oversized. In that case the bits are split into more blocks so that matches share
several, with one trie per combination of shared blocks (Manku, Jain and Das Sarma, 2007).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.functions.expressions import named_exprs
from touchline.llm.components import union_sets
from touchline.llm.workers import prepare_workers
from touchline.operators.frames import union_all
from touchline.operators.joins import lookup_join
from touchline.sources.scratch import materialize

MAX_ROWS_PER_PAIR = 50_000

_FINGERPRINT_BITS = 64
_BITS_PER_STEP = 4
_MAX_SHARED_BLOCKS = 3
_PAIRS_PER_BATCH = 1 << 16

# A node pair is keyed by its trie, its depth, the smaller of its two prefixes, and their XOR.
_PAIR_KEY_COLUMNS = ["trie", "depth", "lesser", "differing"]


def find_hamming_edges(
    nodes: DataFrame,
    max_distance: int,
    pair_rows: int = MAX_ROWS_PER_PAIR,
    shared_blocks: int | None = None,
) -> DataFrame:
    """Return edges (a, b) between the distinct fingerprints in the ``node`` column.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    Node pairs with more than ``pair_rows`` fingerprints, such as a large near-duplicate cluster,
    are split into descendant pairs until they are small enough. ``shared_blocks`` overrides
    ``choose_shared_block_count``. Neither tuning parameter affects the components.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS or pair_rows < 2:
        raise ValueError("max_distance must be from 0 to 63, and pair_rows at least 2")
    prepare_workers(nodes.sparkSession)
    num_shared = shared_blocks or choose_shared_block_count(
        nodes.count(), max_distance, pair_rows
    )
    num_blocks = max_distance + num_shared
    depth = _FINGERPRINT_BITS // num_blocks * num_shared
    paths_sql = ", ".join(
        _permute_blocks_sql(leading, num_blocks)
        for leading in combinations(range(num_blocks), num_shared)
    )
    members = nodes.selectExpr(
        "node", f"posexplode(array({paths_sql})) AS (trie, path)", "0L AS differing"
    )
    small_pair_dfs = []
    while True:
        members = _add_pair_keys(members, depth)
        oversized = materialize(
            members.groupBy(*_PAIR_KEY_COLUMNS)
            .agg(
                *named_exprs(
                    size="count(*)",
                    has_both="differing = 0 OR min(prefix) < max(prefix)",
                )
            )
            .where(f"size > {pair_rows}")
        )
        if oversized.isEmpty():
            break
        small_pair_dfs.append(
            lookup_join(members, oversized, _PAIR_KEY_COLUMNS, "anti")
        )
        step = min(_BITS_PER_STEP, _FINGERPRINT_BITS - depth)
        members = materialize(
            lookup_join(members, oversized.where("has_both"), _PAIR_KEY_COLUMNS, "semi")
        )
        members = _expand_child_pairs(members, step, max_distance)
        depth = depth + step
    return (
        union_all([*small_pair_dfs, members])
        .drop("prefix")
        .repartition(*_PAIR_KEY_COLUMNS)
        .sortWithinPartitions(*_PAIR_KEY_COLUMNS, "path")
        .mapInArrow(partial(_find_edges_in_pairs, max_distance), "a bigint, b bigint")
    )


def choose_shared_block_count(
    num_fingerprints: int, max_distance: int, pair_rows: int = MAX_ROWS_PER_PAIR
) -> int:
    """Return the fewest prefix blocks for which random fingerprints fill at most half a node."""
    for num_shared in range(
        1, min(_MAX_SHARED_BLOCKS, _FINGERPRINT_BITS - max_distance) + 1
    ):
        depth = _FINGERPRINT_BITS // (max_distance + num_shared) * num_shared
        if num_fingerprints >> depth <= pair_rows // 2:
            break
    return num_shared


class Tries:
    """Path-compressed binary tries, one per sorted run of distinct ``paths``.

    Leaf i is path i, and the branch node between paths i and i + 1 has index ``len(paths) + i``.
    Each node stores masks of the bits that are always one and always zero in its subtree.
    """

    def __init__(self, paths: np.ndarray, same_run: np.ndarray):
        self.leaves = num_leaves = len(paths)
        self.ones = np.tile(paths, 2)
        self.zeros = np.tile(~paths, 2)
        self.children = np.zeros((2, 2 * num_leaves), np.int32)
        self.height = np.zeros(2 * num_leaves, np.int8)
        powers = np.uint64(1) << np.arange(_FINGERPRINT_BITS, dtype=np.uint64)
        heights = np.searchsorted(powers, paths[:-1] ^ paths[1:], "right") * same_run
        self.height[num_leaves:-1] = heights

        # For the first and last leaf of each subtree built so far, track its root and opposite end.
        root = np.arange(num_leaves)
        other_end = np.arange(num_leaves)
        for height in np.unique(heights[same_run]):
            splits = np.flatnonzero(heights == height)
            branches = num_leaves + splits
            left = root[splits]
            right = root[splits + 1]
            self.children[:, branches] = left, right
            self.ones[branches] = self.ones[left] & self.ones[right]
            self.zeros[branches] = self.zeros[left] & self.zeros[right]
            first = other_end[splits]
            last = other_end[splits + 1]
            root[first] = root[last] = branches
            other_end[first], other_end[last] = last, first

    def close_leaves(self, splits: np.ndarray, budget: int) -> Iterator[np.ndarray]:
        """Yield batches of leaf pairs within ``budget`` bits that diverge at these split points."""
        stack = [self.children[:, self.leaves + splits]]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_PER_BATCH:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            a, b = pairs
            diff_mask = self.ones[a] & self.zeros[b] | self.zeros[a] & self.ones[b]
            pairs = pairs[:, np.bitwise_count(diff_mask) <= budget]
            is_leaf_pair = pairs.max(axis=0) < self.leaves
            yield pairs[:, is_leaf_pair]
            a, b = pairs = pairs[:, ~is_leaf_pair]
            if pairs.size:
                higher, lower = np.where(
                    self.height[a] >= self.height[b], pairs, pairs[::-1]
                )
                stack.append(
                    np.stack([self.children[:, higher].ravel(), np.tile(lower, 2)])
                )


def _permute_blocks_sql(leading: Sequence[int], num_blocks: int) -> str:
    """Build SQL that moves the ``leading`` blocks of ``node`` first; remainder bits stay last."""
    width, remainder = divmod(_FINGERPRINT_BITS, num_blocks)
    order = [*leading, *(block for block in range(num_blocks) if block not in leading)]
    parts = [f"(node & {2**remainder - 1}L)"]
    for position, block in enumerate(order, 1):
        bits = f"shiftrightunsigned(shiftleft(node, {block * width}), {_FINGERPRINT_BITS - width})"
        parts.append(f"shiftleft({bits}, {_FINGERPRINT_BITS - position * width})")
    return " | ".join(parts)


def _add_pair_keys(members: DataFrame, depth: int) -> DataFrame:
    prefix = f"shiftrightunsigned(path, {_FINGERPRINT_BITS - depth})"
    min_prefix = f"least({prefix}, {prefix} ^ differing)"
    return members.select(
        "*", *named_exprs(depth=str(depth), prefix=prefix, lesser=min_prefix)
    )


def _expand_child_pairs(members: DataFrame, num_bits: int, budget: int) -> DataFrame:
    """Replicate each fingerprint to all pairs ``num_bits`` deeper that stay within ``budget``."""
    child_masks = f"transform(sequence(0, {2**num_bits - 1}), more -> shiftleft(differing, {num_bits}) | more)"
    exploded = members.selectExpr(
        "node", "trie", "path", f"explode({child_masks}) AS differing"
    )
    return exploded.where(f"bit_count(differing) <= {budget}")


def _find_edges_in_pairs(
    budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_pairs(batches):
        nodes = batch["node"].to_numpy()
        paths = batch["path"].to_numpy().view(np.uint64)
        same_pair = _same_pair_as_next(batch)
        prefixes = paths >> (_FINGERPRINT_BITS - batch["depth"].to_numpy()).astype(
            np.uint64
        )
        # Search every branch of a self-pair. For two distinct nodes, search only where they diverge.
        should_search = (batch["differing"].to_numpy()[1:] == 0) | (
            prefixes[:-1] != prefixes[1:]
        )
        roots = np.arange(len(nodes))
        splits = np.flatnonzero(same_pair & should_search)
        for left, right in Tries(paths, same_pair).close_leaves(splits, budget):
            union_sets(roots, left, right)
        yield pa.record_batch({"a": nodes, "b": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _align_batches_to_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no node pair spans a batch boundary."""
    buffered = []
    for batch in batches:
        combined = pa.concat_batches([*buffered, batch])
        last_pair_start = (
            np.flatnonzero(~_same_pair_as_next(combined)).max(initial=-1) + 1
        )
        if last_pair_start:
            yield combined[:last_pair_start]
        buffered = [combined[last_pair_start:]]
    yield from buffered


def _same_pair_as_next(batch: pa.RecordBatch) -> np.ndarray:
    return np.all(
        [np.diff(batch[name].to_numpy()) == 0 for name in _PAIR_KEY_COLUMNS], axis=0
    )
