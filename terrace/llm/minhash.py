"""Per-text signatures for near-duplicate detection: shingle sets, MinHash LSH bands and odd sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Number of shingles permuted at a time, sized to keep the products in the CPU cache.
_CHUNK_SIZE = 128


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO
    return values ^ (values >> np.uint64(32))


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and operations for finding near-duplicate pairs.

    Texts are near-duplicates if the Jaccard similarity of their ``shingle_words``-word shingles is at least
    ``threshold_percent``. LSH bands and sketches only select candidate pairs. Each is sized for a false negative
    rate of ``miss_probability`` exactly at the threshold; the rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    samples: int = 512
    sketch_bits: int = 1024
    miss_probability: float = 1e-6
    max_bands: int = 48

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold_percent < 100
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "expected positive shingles, a threshold of 1 to 99 and whole 64-bit words of sketch"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The number of LSH bands and rows per band, using the longest bands that satisfy ``miss_probability``."""
        for rows in range(min(self.samples, 64), 0, -1):
            bands = math.ceil(
                math.log(self.miss_probability)
                / math.log1p(-((self.threshold_percent / 100) ** rows))
            )
            if bands <= self.max_bands and bands * rows <= self.samples:
                return bands, rows
        raise ValueError("this threshold needs more bands or samples")

    @cached_property
    def max_sketch_distance(self) -> int:
        """A probabilistic upper bound on the Hamming distance between the odd sketches of near-duplicates.

        Every sample on which two texts disagree flips two bits of the XOR of their sketches. The variance of its
        popcount comes from the number of such samples and, to a lesser extent, from collisions that cancel flips.
        """
        jaccard_distance = 1 - self.threshold_percent / 100
        load = 4 * self.samples * jaccard_distance / self.sketch_bits
        mean = self.sketch_bits / 2 * (1 - math.exp(-load))
        sampling_var = (
            4
            * math.exp(-2 * load)
            * self.samples
            * jaccard_distance
            * (1 - jaccard_distance)
        )
        collision_var = (
            self.sketch_bits / 4 * (1 - math.exp(-2 * load) * (1 + 2 * load))
        )
        return math.ceil(
            NormalDist(mean, math.sqrt(sampling_var + collision_var)).inv_cdf(
                1 - self.miss_probability
            )
        )

    @cached_property
    def _seeds(self) -> np.ndarray:
        return np.array(
            [xxh3_64_intdigest(b"", seed) | 1 for seed in range(self.samples)],
            np.uint64,
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. Non-blank text shorter than a shingle yields one hash."""
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return hashes
        num_shingles = max(len(words) - self.shingle_words + 1, 1)
        shingles = hashes[:num_shingles]
        for offset in range(1, len(words) - num_shingles + 1):
            shingles = _mix_bits(shingles) + hashes[offset : offset + num_shingles]
        shingles.sort()
        return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]

    def _samples(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum shingle hash under each permutation, mixed with that permutation's seed."""
        multipliers = self._seeds.astype(np.uint32)
        hashes = (shingles >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
        min_hashes = np.full(self.samples, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes), _CHUNK_SIZE):
            np.minimum(
                min_hashes,
                (hashes[start : start + _CHUNK_SIZE] * multipliers).min(axis=0),
                out=min_hashes,
            )
        return _mix_bits(_mix_bits(min_hashes + self._seeds))

    def signature(
        self, text: bytes
    ) -> tuple[int, bytes | None, np.ndarray | None, bytes | None]:
        """Return a text's distinct shingle count, shingle set digest, LSH band keys and odd sketch."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None, None
        samples = self._samples(shingles)
        band_keys = (
            samples[: math.prod(self.banding)]
            .reshape(self.banding)
            .sum(axis=1)
            .view(np.int64)
        )
        parities = (
            np.bincount(
                (samples % self.sketch_bits).view(np.int64), minlength=self.sketch_bits
            )
            & 1
        )
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            band_keys,
            np.packbits(parities).tobytes(),
        )

    def sketch_words(self, sketches: list[bytes]) -> np.ndarray:
        """Deserialize odd sketches into rows of 64-bit words."""
        return np.frombuffer(b"".join(sketches), np.uint64).reshape(
            -1, self.sketch_bits // 64
        )

    def look_alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the odd sketch pairs close enough in Hamming distance to be near-duplicate candidates."""
        return (
            np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int32)
            <= self.max_sketch_distance
        )

    def linked(
        self, shingles: np.ndarray, candidates: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the ``candidates`` whose exact Jaccard similarity to ``shingles`` meets the threshold.

        All shingle sets must be non-empty.
        """
        sizes = np.array([len(candidate) for candidate in candidates])
        candidate_shingles = np.concatenate(candidates)
        is_shared = (
            shingles.take(shingles.searchsorted(candidate_shingles), mode="clip")
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return 100 * intersection_sizes >= self.threshold_percent * (
            len(shingles) + sizes - intersection_sizes
        )
