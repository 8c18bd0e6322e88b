"""Distributed suffix array construction with DC3 (Kärkkäinen, Sanders and Burkhardt, JACM 2006).

1. Sort the symbol triples at the *sampled* positions (those not divisible by 3) and replace each with its rank.
2. Recursively sort the suffixes of this reduced string, which ranks the sampled suffixes.
3. Merge in the remaining suffixes. Any two positions reach sampled positions at a common offset of 0, 1 or 2, so
   a few symbols and two sampled ranks are enough to compare any two suffixes.
4. Suffixes with equal prefixes are now adjacent, and the same comparison finds the group boundaries.

Only the first ``depth`` symbols of a suffix are compared, so the recursion ends early (50, 16, 4) and equal prefixes
get equal ranks. Each sort is a sample sort: blocks deduplicate their items and shuffle them into range partitions.
No task sees more than one block or range partition, and comparisons never rely on hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql.functions import col, monotonically_increasing_id

from tilltrail.llm.arrays import (
    dense_ranks,
    lengths_to_offsets,
    hash_rows,
    composite_sort_key,
)
from tilltrail.llm.blocks import Responses, Block, Blocks, Requests, Table

RANGE_SYMBOLS = 2**19

_MAX_RANGES = 2**20
_SAMPLES_PER_RANGE = 32
_MAX_DIRECT_SORT_DEPTH = 4
# Each entry: two residues mod 3, the offset at which both are sampled, and which of its two sampled ranks each uses.
_RESIDUE_COMPARISONS = ((1, 2, 0, 0, 0), (0, 1, 1, 0, 1), (2, 0, 2, 1, 1))


def rank_suffixes(
    blocks: Blocks, depth: int, range_symbols: int = RANGE_SYMBOLS
) -> Blocks:
    """Add ``ranks``: the global dense rank of each selected suffix, ordered by its first ``depth`` symbols.

    Each block holds a ``symbols`` array and a ``wanted`` mask that selects the positions to rank. Every selected
    suffix must have at least ``depth`` symbols, which also keeps comparisons from reading past the end of a text.
    Ranks use the smallest integer type that fits them all.
    """
    return _rank_level(blocks, _Level(0, depth), _count_ranges(blocks, range_symbols))


def find_later_occurrences(
    blocks: Blocks,
    depth: int,
    get_order_keys: Callable[[Block], np.ndarray],
    build_rows: Callable[[Block, np.ndarray], dict],
    schema: str,
    range_symbols: int = RANGE_SYMBOLS,
) -> Table:
    """Find selected suffixes that share their first ``depth`` symbols with a suffix that has a smaller order key.

    ``get_order_keys`` returns a numeric key for each selected position in a block. ``build_rows`` builds the output
    rows from a block and the duplicate positions found in it.
    """
    level = _Level(0, depth)
    num_ranges = _count_ranges(blocks, range_symbols)
    blocks, suffixes = _build_suffix_sort_keys(blocks, level, num_ranges)
    partition_by_range = _make_range_partitioner(blocks, suffixes, num_ranges)

    def build_requests(block: Block) -> Requests:
        requests = partition_by_range(block)
        min_keys = _min_per_run(
            get_order_keys(block), requests.of_item, len(requests.owners)
        )
        return requests._replace(columns=[*requests.columns, min_keys])

    def flag_duplicates(columns: list[np.ndarray]) -> Responses:
        *suffix_columns, order_keys = columns
        group_ids, first_indices = suffixes.ranks(suffix_columns)
        return Responses(
            [
                _min_per_run(order_keys, group_ids, len(first_indices))[group_ids]
                < order_keys
            ]
        )

    def emit_duplicates(
        block: Block, requests: Requests, has_earlier: np.ndarray
    ) -> dict:
        group_ids = requests.of_item
        block_min_keys = requests.columns[-1]
        return build_rows(
            block,
            suffixes.positions(block)[
                (has_earlier[group_ids] > 0)
                | (block_min_keys[group_ids] < get_order_keys(block))
            ],
        )

    return blocks.consult(build_requests, flag_duplicates).into_rows(
        emit_duplicates, schema
    )


@dataclass(frozen=True)
class _Level:
    """One recursion level. Its string holds the parent level's triple ranks at residue 1, then those at residue 2."""

    number: int
    depth: int

    def array(self, name: str) -> str:
        return f"{name}{self.number or ''}"

    @property
    def below(self) -> "_Level":
        return _Level(self.number + 1, (self.depth - 2) // 3)

    def wanted_positions(self, block: Block) -> np.ndarray:
        return np.flatnonzero(block[self.array("wanted")])

    def wanted_below(self, block: Block) -> np.ndarray:
        """Return a reduced-string mask of the sampled suffixes at most two positions after a selected position."""
        dilated = _dilate_mask(block[self.array("wanted")], 3)
        by_residue = np.pad(dilated, (0, -len(dilated) % 3)).reshape(-1, 3).T
        return by_residue[1:].ravel()

    def named_below(self, block: Block) -> np.ndarray:
        """Return a mask of the reduced-string symbols covered by the next level's selected suffixes."""
        return _dilate_mask(self.wanted_below(block), self.below.depth)

    def triple_positions(self, block: Block) -> np.ndarray:
        mod1_mask, mod2_mask = np.split(self.named_below(block), 2)
        return np.concatenate(
            [3 * np.flatnonzero(mod1_mask) + 1, 3 * np.flatnonzero(mod2_mask) + 2]
        )


@dataclass(frozen=True)
class _Substrings:
    """Sort keys for fixed-width substrings, compared lexicographically."""

    level: _Level
    width: int
    positions: Callable[[Block], np.ndarray]

    def columns(self, block: Block, positions: np.ndarray) -> list[np.ndarray]:
        symbols = block[self.level.array("symbols")]
        return [symbols[offset:][positions] for offset in range(self.width)]

    def splitter_positions(self, block: Block) -> np.ndarray:
        return self.positions(block)[::2]

    def splitter_order(self) -> list[int]:
        return list(range(self.width))

    @staticmethod
    def ranks(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return dense_ranks(composite_sort_key(columns))


@dataclass(frozen=True)
class _Suffixes:
    """Sort keys for suffixes: the residue, two leading symbols, two sampled suffix ranks and a few trailing symbols.

    A rank covers ``3 * below.depth`` symbols, and the trailing symbols extend the comparison to exactly ``depth``.
    """

    level: _Level

    @property
    def width(self) -> int:
        return 5 + len(self._tail)

    @property
    def _tail(self) -> range:
        return range(3 * self.level.below.depth, self.level.depth)

    def positions(self, block: Block) -> np.ndarray:
        return self.level.wanted_positions(block)

    def columns(self, block: Block, positions: np.ndarray) -> list[np.ndarray]:
        symbols = block[self.level.array("symbols")]
        sampled_ranks = block[self.level.below.array("ranks")].reshape(2, -1).T.ravel()
        triple_idx = positions // 3
        residue = (positions - 3 * triple_idx).astype(np.uint8)
        next_sampled = 2 * triple_idx + (residue == 2)
        head, tail = (
            [symbols[offset:][positions] for offset in offsets]
            for offsets in (range(2), self._tail)
        )
        return [
            residue,
            *head,
            sampled_ranks[next_sampled],
            sampled_ranks[1:][next_sampled],
            *tail,
        ]

    def splitter_positions(self, block: Block) -> np.ndarray:
        """Return candidate splitters, all at residue 0, since Spark can sort same-residue suffixes by plain columns."""
        return 3 * np.flatnonzero(block[self.level.array("wanted")][::3])

    def splitter_order(self) -> list[int]:
        return [1, 3, *range(6, self.width)]

    @staticmethod
    def ranks(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Merge the three residue classes by sorting them pairwise and counting each suffix's predecessors."""
        residue = columns[0]
        head = columns[1:3]
        sampled_ranks = columns[3:5]
        tail = columns[5:]
        class_rows = [np.flatnonzero(residue == value) for value in range(3)]
        num_smaller = [np.zeros(len(rows), np.int64) for rows in class_rows]
        for left, right, offset, left_rank_idx, right_rank_idx in _RESIDUE_COMPARISONS:
            pair_rows = np.concatenate([class_rows[left], class_rows[right]])
            rank_key = np.concatenate(
                [
                    sampled_ranks[left_rank_idx][class_rows[left]],
                    sampled_ranks[right_rank_idx][class_rows[right]],
                ]
            )
            leading, trailing = (
                [column[pair_rows] for column in part]
                for part in (head[:offset], tail[offset:])
            )
            ranks, first_indices = dense_ranks(
                composite_sort_key([*leading, rank_key, *trailing])
            )
            left_ranks, right_ranks = np.split(ranks, [len(class_rows[left])])
            left_offsets = lengths_to_offsets(
                np.bincount(left_ranks, minlength=len(first_indices))
            )
            num_smaller[left] += lengths_to_offsets(np.bincount(ranks))[left_ranks]
            num_smaller[right] += left_offsets[right_ranks]

        occupied = np.zeros(len(residue), bool)
        sparse_ranks = np.empty(len(residue), np.int64)
        for rows, count in zip(class_rows, num_smaller):
            sparse_ranks[rows], occupied[count] = count, True
        ranks = (np.cumsum(occupied) - 1)[sparse_ranks]
        first_indices = np.empty(np.count_nonzero(occupied), np.int64)
        first_indices[ranks] = np.arange(len(ranks))
        return ranks, first_indices


def _rank_level(blocks: Blocks, level: _Level, num_ranges: int) -> Blocks:
    def store_ranks(block: Block, ranks: np.ndarray) -> Block:
        unused_arrays = [
            level.below.array(name) for name in ("symbols", "wanted", "ranks")
        ] + [level.array("symbols")]
        return block.updated(
            {
                level.array("ranks"): _scatter_by_mask(
                    ranks, block[level.array("wanted")]
                )
            },
            drop=unused_arrays,
        )

    return _rank_items(
        *_build_suffix_sort_keys(blocks, level, num_ranges), num_ranges, store_ranks
    )


def _build_suffix_sort_keys(
    blocks: Blocks, level: _Level, num_ranges: int
) -> tuple[Blocks, _Substrings | _Suffixes]:
    """Rank the sampled triples and recurse on the reduced string, unless prefixes are short enough to sort directly."""
    if level.depth <= _MAX_DIRECT_SORT_DEPTH:
        return blocks, _Substrings(level, level.depth, level.wanted_positions)

    def store_reduced_string(block: Block, triple_ranks: np.ndarray) -> Block:
        reduced = _scatter_by_mask(triple_ranks, level.named_below(block))
        wanted = level.wanted_below(block)
        return block.updated(
            {level.below.array("symbols"): reduced, level.below.array("wanted"): wanted}
        )

    reduced_blocks = _rank_items(
        blocks,
        _Substrings(level, 3, level.triple_positions),
        num_ranges,
        store_reduced_string,
    )
    return _rank_level(reduced_blocks, level.below, num_ranges), _Suffixes(level)


def _rank_items(
    blocks: Blocks,
    items: _Substrings | _Suffixes,
    num_ranges: int,
    store_ranks: Callable[[Block, np.ndarray], Block],
) -> Blocks:
    """Compute the global dense ranks of each block's items and save them with ``store_ranks``."""

    def rank_partition(columns: list[np.ndarray]) -> Responses:
        ranks, first_indices = items.ranks(columns)
        return Responses([ranks], [len(first_indices)])

    responses = blocks.consult(
        _make_range_partitioner(blocks, items, num_ranges), rank_partition
    )
    sizes = responses.tallies().select("owner", col("tally")[0]).toArrow()
    rank_offsets = lengths_to_offsets(
        np.bincount(sizes[0].to_numpy(), sizes[1].to_numpy()).astype(np.int64)
    )
    rank_dtype = np.min_scalar_type(-rank_offsets[-1] - 1)

    def assign_global_ranks(
        block: Block, requests: Requests, local_ranks: np.ndarray
    ) -> Block:
        return store_ranks(
            block,
            (rank_offsets[requests.owners] + local_ranks).astype(rank_dtype)[
                requests.of_item
            ],
        )

    return responses.into_blocks(assign_global_ranks)


def _make_range_partitioner(
    blocks: Blocks, items: _Substrings | _Suffixes, num_ranges: int
) -> Callable[[Block], Requests]:
    """Return a function that deduplicates a block's items and assigns each to its range partition."""
    splitters = _choose_splitters(blocks, items, num_ranges)

    def build_requests(block: Block) -> Requests:
        item_columns = items.columns(block, items.positions(block))
        columns = [
            np.concatenate([column, bounds.astype(column.dtype)])
            for column, bounds in zip(item_columns, splitters)
        ]
        ranks, first_indices = items.ranks(columns)
        item_ranks, splitter_ranks = np.split(ranks, [len(item_columns[0])])
        is_item, is_range_start = np.zeros((2, len(first_indices)), bool)
        is_item[item_ranks], is_range_start[splitter_ranks] = True, True
        partition_ids = np.cumsum(is_range_start)[is_item]
        distinct_rows = first_indices[is_item]
        return Requests(
            partition_ids,
            [column[distinct_rows] for column in columns],
            (np.cumsum(is_item) - 1)[item_ranks],
        )

    return build_requests


def _choose_splitters(
    blocks: Blocks, items: _Substrings | _Suffixes, num_ranges: int
) -> list[np.ndarray]:
    """Sample up to roughly ``num_ranges`` evenly spaced partition boundaries. They only affect load balancing."""
    if num_ranges == 1:
        return [np.zeros(0, np.int64)] * items.width
    stride = max(1, blocks.size // (3 * num_ranges * _SAMPLES_PER_RANGE))
    column_names = [f"column{i}" for i in range(items.width)]

    def sample_block(block: Block) -> dict:
        positions = items.splitter_positions(block)
        sampled = positions[
            hash_rows([positions + (len(positions) << 32)]) % stride == 0
        ]
        return {
            name: column.astype(np.int64)
            for name, column in zip(column_names, items.columns(block, sampled))
        }

    sample = blocks.space.write(
        blocks.rows(sample_block, ", ".join(f"{name} bigint" for name in column_names))
    )
    sorted_sample = sample.rows.orderBy(
        *(column_names[i] for i in items.splitter_order())
    )
    splitters = sorted_sample.filter(
        monotonically_increasing_id() % _SAMPLES_PER_RANGE == 0
    ).toArrow()
    blocks.space.release(sample)
    return [column.to_numpy() for column in splitters.columns]


def _count_ranges(blocks: Blocks, range_symbols: int) -> int:
    return min(_MAX_RANGES, blocks.size // range_symbols + 1)


def _min_per_run(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    min_values = np.full(num_groups, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _dilate_mask(mask: np.ndarray, width: int) -> np.ndarray:
    """Extend each true position in the mask over the next ``width - 1`` positions."""
    dilated = mask.copy()
    for shift in range(1, width):
        dilated[shift:] |= mask[:-shift]
    return dilated


def _scatter_by_mask(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    scattered = np.zeros(len(mask), values.dtype)
    scattered[mask] = values
    return scattered
