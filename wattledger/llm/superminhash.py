"""SuperMinHash signatures (Ertl, 2017) and LSH banding.

Standard MinHash draws an independent value for each element and slot. Here each element visits the
slots in its own random permutation, and its candidate value for the n-th slot is n plus a random
fraction. The probability that two signatures match in a slot is still the Jaccard similarity of
their sets, but one element rarely supplies the minimum for many slots, which lowers the variance.
Later steps produce higher values, so a set can stop early once all its slots are filled.
"""

import math
from typing import NamedTuple

import numpy as np

from wattledger.llm.arrays import mix64
from wattledger.llm.shingles import GOLDEN_RATIO_64, Hashes

EMPTY = np.iinfo(np.uint64).max
_PREFERRED_SLOTS = 192


class Banding(NamedTuple):
    """LSH parameters. Two sets are a candidate pair if all `rows` slots match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, similarity: float, miss_rate: float) -> "Banding":
        """Return the most selective banding with a false negative rate <= `miss_rate` at `similarity`."""

        def build_banding(rows: int) -> "Banding":
            band_miss_prob = max(1 - similarity**rows, miss_rate)
            return cls(math.ceil(math.log(miss_rate) / math.log(band_miss_prob)), rows)

        rows = 1
        while math.prod(build_banding(rows + 1)) <= _PREFERRED_SLOTS:
            rows += 1
        return build_banding(rows)

    def buckets(self, sets: Hashes) -> np.ndarray:
        """Return one 64-bit bucket key per band for each set."""
        num_slots = self.bands * self.rows
        salted = mix64(
            compute_signatures(sets, num_slots)
            + np.arange(num_slots, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        return salted.reshape(-1, self.bands, self.rows).sum(2)


def compute_signatures(sets: Hashes, num_slots: int) -> np.ndarray:
    """Return one signature per set. Values pack the step (high 32 bits) and fraction (low 32 bits).

    Step n of every element's own Fisher-Yates shuffle runs in a single vectorized pass.
    """
    signatures = np.full((len(sets.sizes), num_slots), EMPTY)
    seeds, set_ids = sets.values, sets.owners()
    is_incomplete = sets.sizes > 0
    for step in range(num_slots):
        seeds = seeds + GOLDEN_RATIO_64
        bits = mix64(seeds)
        swap_index = step + ((bits & 0xFFFFFFFF) * (num_slots - step) >> 32).astype(
            np.intp
        )
        if step == 0:
            slot = swap_index
        else:
            slot = permutations[offsets + swap_index]
            permutations[offsets + swap_index] = permutations[offsets + step]
        np.minimum.at(
            signatures.reshape(-1), set_ids * num_slots + slot, bits >> 32 | step << 32
        )

        is_incomplete[is_incomplete] = signatures[is_incomplete].max(1) == EMPTY
        if not is_incomplete.any():
            break
        is_active = is_incomplete[set_ids]
        seeds = seeds[is_active]
        set_ids = set_ids[is_active]
        if step == 0:
            # Large sets are complete by now, so permutations are only allocated for small ones.
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(seeds)
            )
            offsets = np.arange(len(seeds)) * num_slots
            permutations[offsets + swap_index[is_active]] = 0
        else:
            offsets = offsets[is_active]
    return signatures
