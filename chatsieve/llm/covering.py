"""Hamming-distance similarity join on 64-bit values using anchor points (Afrati et al. 2012).

The anchors are the codewords of a covering code, so every value has a home anchor within the
covering radius. Each value is replicated to all anchors within that radius plus the distance
threshold, which includes the home anchor of each of its neighbours.

A single 64-bit code with small enough buckets would replicate each value thousands of times.
Instead, the bits are split into blocks with one code each, and the distance threshold is divided
so that any two neighbours are within the allowance of at least one block. No match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.batches import list_element_indices, split_ranges_by_weight
from chatsieve.llm.buckets import connected_component_labels, map_tiles

BITS = 64
COVERING_RADIUS = 1
SHARD_SIZE = 4096
_PAIR_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class BlockCode:
    """A Hamming code over the ``width`` bits starting at bit ``shift``.

    ``allowance`` is the maximum Hamming distance searched within the block. If the width is not one
    less than a power of two, columns of the parity-check matrix repeat, which keeps the covering
    radius at 1.
    """

    shift: int
    width: int
    allowance: int

    @property
    def checks(self) -> int:
        return (self.width + 1).bit_length() - 1

    @property
    def columns(self) -> list[int]:
        """The columns of the parity-check matrix, i.e. the syndrome of each single bit."""
        return [bit % (2**self.checks - 1) + 1 for bit in range(self.width)]

    def corrections(self) -> list[list[int]]:
        """Return each syndrome's XOR masks that yield an anchor in range, fewest bits first."""
        masks_by_syndrome = [[] for _ in range(2**self.checks)]
        columns = self.columns
        for num_flips in range(COVERING_RADIUS + self.allowance + 1):
            for bits in combinations(range(self.width), num_flips):
                syndrome = reduce(xor, (columns[bit] for bit in bits), 0)
                masks_by_syndrome[syndrome].append(sum(1 << bit for bit in bits))
        return masks_by_syndrome

    def replicate(self, nodes_df: DataFrame) -> DataFrame:
        """Emit one row per ``node`` and ``anchor`` in range; ``is_home`` flags the home anchor."""
        block = F.shiftrightunsigned("node", self.shift).bitwiseAND(2**self.width - 1)
        mask_lookup = F.from_json(
            F.lit(str(self.corrections())), "ARRAY<ARRAY<BIGINT>>"
        )
        flips = F.posexplode(mask_lookup[self._syndrome(block)]).alias("rank", "flips")
        anchor = F.shiftleft(block.bitwiseXOR(F.col("flips")), 6) + self.shift
        return nodes_df.select("node", flips).select(
            "node", anchor.alias("anchor"), (F.col("rank") == 0).alias("is_home")
        )

    def _syndrome(self, block: Column) -> Column:
        def compute_parity(check: int) -> Column:
            mask = sum(
                (column >> check & 1) << bit for bit, column in enumerate(self.columns)
            )
            return F.bit_count(block.bitwiseAND(mask)) % 2

        return sum(compute_parity(check) * 2**check for check in range(self.checks))


def block_codes(max_distance: int, blocks: int) -> list[BlockCode]:
    """Build the codes for two or more bit blocks.

    Two values must differ in at least ``max_distance + 1`` bits to exceed every block's allowance.
    """
    bounds = [BITS * index // blocks for index in range(blocks + 1)]
    codes = (
        BlockCode(bounds[index], bounds[index + 1] - bounds[index], distance_budget - 1)
        for index in range(blocks)
        if (distance_budget := (max_distance + 1 + index) // blocks)
    )
    return list(codes)


def hamming_edges(
    nodes_df: DataFrame, max_distance: int, blocks: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``src, dst`` edges between the distinct ``node`` values.

    The edges give the same connected components as linking all pairs within ``max_distance``.
    """

    def find_edges(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        nodes = batch["node"].to_numpy()
        home_rows = np.flatnonzero(batch["is_home"].to_numpy(zero_copy_only=False))
        tile_ids = np.searchsorted(offsets, home_rows, side="right") - 1
        tile_starts = offsets[tile_ids]
        tile_sizes = np.diff(offsets)[tile_ids]
        roots = np.arange(len(nodes))
        for start, stop in split_ranges_by_weight(tile_sizes, _PAIR_BATCH_SIZE):
            home_idx, member_idx = list_element_indices(tile_sizes[start:stop])
            left = home_rows[start + home_idx]
            right = tile_starts[start + home_idx] + member_idx
            is_match = (
                np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
                <= max_distance
            )
            roots = connected_component_labels(
                len(nodes), roots[left[is_match]], roots[right[is_match]]
            )[roots]
        linked_rows = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"src": nodes[linked_rows], "dst": nodes[roots[linked_rows]]}
        )

    replicated_dfs = (
        code.replicate(nodes_df) for code in block_codes(max_distance, blocks)
    )
    members_df = reduce(lambda left, right: left.union(right), replicated_dfs)
    # Skip pairs where neither value has this anchor as its home; their home anchors compare them.
    members_df = members_df.withColumn("clique", F.when(~F.col("is_home"), True))
    return map_tiles(
        members_df, ["anchor"], shard_size, find_edges, "src BIGINT, dst BIGINT"
    )
