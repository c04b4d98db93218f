"""BagMinHash signatures (Ertl, KDD 2018) of texts as bags of word shingles, inside a task."""

import numpy as np
import pyarrow as pa

from pricewright.llm.arrays import (
    GOLDEN_GAMMA,
    hash_ngrams,
    mixed,
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
    find_runs,
)
from pricewright.llm.words import TokenizedTexts


class ShingleBags:
    """The different shingles of each text as hashes, with the text that owns each and its count.

    A text with fewer words than a shingle, or with none, is one shingle.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = TokenizedTexts(texts)
        padded = lengths_to_offsets(np.maximum(words.counts, shingle_words))
        tokens = np.zeros(padded[-1], np.uint64)
        tokens[concat_ranges(padded[:-1], words.counts)] = words.hashes()
        self.sizes = np.diff(padded) - shingle_words + 1
        shingles = hash_ngrams(tokens, shingle_words)[
            concat_ranges(padded[:-1], self.sizes)
        ]
        offsets = lengths_to_offsets(self.sizes).tolist()
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        owners = lengths_to_group_ids(self.sizes)
        firsts, self.weights = find_runs(owners, shingles)
        self.owners = owners[firsts]
        self.shingles = shingles[firsts]

    def units(self) -> np.ndarray:
        """A hash for the first, second, ... occurrence of each shingle, `sizes` of them per text.

        The overlap of two bags is the number of units that both have.
        """
        occurrences = concat_ranges(0, self.weights).astype(np.uint64)
        return np.repeat(self.shingles, self.weights) + occurrences * GOLDEN_GAMMA

    def unit_sets(self) -> list[np.ndarray]:
        return np.split(self.units(), np.cumsum(self.sizes))[:-1]


def compute_signatures(bags: ShingleBags, size: int) -> np.ndarray:
    """`size` values per bag. Two bags agree in one with their weighted Jaccard similarity.

    Every unit of a shingle's weight is a level with a Poisson process of rate 1, whose points fall
    into random slots; a slot keeps its earliest point. Levels are not simulated one by one. The
    ranges 1, 2, 3-4, 5-8, ... each have one process at their joint rate, and a point descends from
    there to its level by random bits, counting only if that is within the weight. A process stops
    once it is later than all slots of its bag, which for most shingles is at its first point.
    """
    n_ranges = np.frexp(bags.weights - 1)[1] + 1
    shingle = lengths_to_group_ids(n_ranges)
    tier = concat_ranges(0, n_ranges)
    below = (1 << tier) >> 1
    width = np.maximum(below, 1).astype(np.uint64)[:, None]
    within = (bags.weights[shingle] - below).astype(np.uint64)[:, None]
    seed = mixed(bags.shingles[shingle] + tier.astype(np.uint64) * GOLDEN_GAMMA)[
        :, None
    ]
    bag = bags.owners[shingle]
    time = np.zeros((len(bag), 1))

    slots = np.full((len(bags.sizes), size), np.inf)
    drawn = 0
    while len(bag):
        numbers = np.arange(drawn, max(2 * drawn, 1), dtype=np.uint64)
        timing = mixed(seed + numbers * GOLDEN_GAMMA)
        times = time + np.cumsum(
            -np.log(((timing >> 11) + 1) * 2.0**-53) / width, axis=1
        )
        choice = mixed(timing)
        slot = ((choice >> 32) * size >> 32).astype(np.int64) + (bag * size)[:, None]
        counts = (choice & (width - 1)) < within
        np.minimum.at(slots.ravel(), slot[counts], times[counts])
        going = np.flatnonzero(times[:, -1] < slots.max(axis=1)[bag])
        bag = bag[going]
        seed = seed[going]
        width = width[going]
        within = within[going]
        time = times[going, -1:]
        drawn += len(numbers)
    # Single precision hides the last bits, in which the logarithms of two machines may differ.
    return slots.astype(np.float32)


def hash_bands(values: np.ndarray, n_bands: int) -> np.ndarray:
    """One hash for each of `n_bands` equal stretches of every signature."""
    bands = values.view(np.uint32).reshape(
        len(values), n_bands, values.shape[1] // n_bands
    )
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(bands.shape[2]):
        keys = mixed(keys + bands[:, :, row])
    return keys.view(np.int64)
