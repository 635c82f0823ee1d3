"""Re-Pair compression (Larsson and Moffat, 1999) for the token ids of one shard.

Frequent symbol pairs are replaced by new symbols until none remain. Each round replaces many pairs at once: every
occurrence whose pair is more frequent than the two that overlap it, since it would be replaced before them anyway.
"""

from dataclasses import dataclass

import numpy as np

from shelfmark.llm.batches import lengths_to_offsets, find_run_starts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TIE_BREAKER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``terminals`` are token ids. Symbol ``terminals + n`` expands to the pair
    ``rules[n]``, and recursively to ``lengths[n]`` token ids."""

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that overlap this range."""
        symbol_lengths = np.concatenate(
            [np.ones(self.terminals, np.int64), self.lengths]
        )
        offsets = lengths_to_offsets(symbol_lengths.take(self.sequence))
        first = np.searchsorted(offsets, start, side="right") - 1
        last = np.searchsorted(offsets[:-1], stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        ids = np.empty(offsets[last] - offsets[first], self.sequence.dtype)
        while len(symbols):
            ids[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            left, right = self.rules.take(
                symbols.take(nonterminal_idx) - self.terminals, axis=0
            ).T
            positions = positions.take(nonterminal_idx)
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions, positions + symbol_lengths.take(left)]
            )
        return ids[start - offsets[first] : stop - offsets[first]]


def _find_overlapping_pairs(
    symbols: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Find every second pair in a run of identical symbols. It overlaps the previous one, so both can't be replaced."""
    repeat_positions = np.flatnonzero((symbols[:-1] == symbols[1:]) & is_candidate[:-1])
    index = np.arange(len(repeat_positions))
    starts = find_run_starts(repeat_positions - index)
    return repeat_positions[
        (index - np.repeat(starts, np.diff(starts, append=len(repeat_positions)))) % 2
        == 1
    ]


def _find_representative_indices(values: np.ndarray) -> np.ndarray:
    """Map each value to the index of one of its occurrences, so that equal values get the same index.

    Uses a hash table, which is faster than sorting. Values overwritten by a slot collision are resolved recursively.
    """
    hashes = values * _HASH_MULTIPLIER
    bits = len(values).bit_length()
    slots = (hashes >> np.uint64(64 - bits)).view(np.int64)
    hash_table = np.empty(1 << bits, np.int32)
    hash_table.put(slots, np.arange(len(values), dtype=np.int32))
    indices = hash_table.take(slots).astype(np.int64)
    collisions = np.flatnonzero(hashes.take(indices) != hashes)
    if len(collisions):
        indices[collisions] = collisions.take(
            _find_representative_indices(hashes.take(collisions))
        )
    return indices


def compress(ids: np.ndarray, min_count: int = 4) -> Grammar:
    """Compress ``ids`` into a grammar whose sequence has no pair occurring ``min_count`` or more times.

    A rule is stored as three integers, so it saves space at four or more occurrences.
    """
    terminals = int(ids.max(initial=0)) + 1
    symbol_lengths = np.ones(terminals, ids.dtype)
    rules = [np.empty((0, 2), ids.dtype)]
    sequence = ids.copy()
    keep_mask = np.ones(len(ids), dtype=bool)
    # If a pair is infrequent, so is any pair that later forms at its position. Each round therefore processes only the
    # symbols of candidate pairs, and writes replacements back to their original positions in the sequence.
    symbols = ids.copy()
    positions = np.arange(len(ids))
    is_candidate = keep_mask.copy()
    while True:
        overlapping = _find_overlapping_pairs(symbols, is_candidate)
        is_candidate[overlapping] = False
        pair_starts = np.flatnonzero(is_candidate[:-1])
        pair_ids = _find_representative_indices(
            symbols.take(pair_starts).astype(np.uint64) << np.uint64(32)
            | symbols[1:].take(pair_starts)
        )
        counts = np.bincount(pair_ids)
        frequent = np.flatnonzero(counts >= min_count)
        if not len(frequent):
            return Grammar(
                terminals,
                np.concatenate(rules),
                symbol_lengths[terminals:],
                sequence.compress(keep_mask),
            )

        # Break ties by hash, so that a long repeated passage shrinks by a third in every round.
        frequent = frequent.take(
            np.argsort(
                counts.take(frequent) << 32 | frequent.astype(np.uint32) * _TIE_BREAKER
            )
        )
        rank_by_pair = np.zeros(len(pair_starts), np.int32)
        ranks = np.zeros(len(symbols) + 1, np.int32)
        rank_by_pair[frequent] = np.arange(len(frequent)) + 1
        ranks[1:][pair_starts] = rank_by_pair.take(pair_ids)
        local_maxima = np.flatnonzero(ranks[1:-1] > np.maximum(ranks[:-2], ranks[2:]))
        maxima_ranks = ranks[1:].take(local_maxima) - np.int64(1)
        needs_rule = np.bincount(maxima_ranks, minlength=len(frequent)) >= min_count
        selected = np.flatnonzero(needs_rule.take(maxima_ranks))
        replace_idx = local_maxima.take(selected)
        rule_ids = (np.cumsum(needs_rule) - 1).take(maxima_ranks.take(selected))

        representative_idx = pair_starts.take(frequent[needs_rule])
        rules.append(
            np.stack(
                [symbols[representative_idx], symbols[representative_idx + 1]], axis=1
            )
        )
        symbols[replace_idx] = sequence[positions.take(replace_idx)] = (
            len(symbol_lengths) + rule_ids
        )
        keep_mask[positions.take(replace_idx + 1)] = False
        symbol_lengths = np.concatenate(
            [symbol_lengths, symbol_lengths[rules[-1]].sum(axis=1, dtype=ids.dtype)]
        )

        is_candidate = ranks[1:] > 0
        is_candidate[overlapping] = True
        is_candidate[replace_idx] = is_candidate.take(replace_idx + 1)
        is_active = is_candidate | np.roll(is_candidate, 1)
        is_active[replace_idx + 1] = False
        active_idx = np.flatnonzero(is_active)
        symbols = symbols.take(active_idx)
        positions = positions.take(active_idx)
        is_candidate = is_candidate.take(active_idx)
