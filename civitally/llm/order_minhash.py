"""Order MinHash text sketches and the edit similarity that they approximate.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance",
2019. This implementation uses word shingles as the k-mers.
"""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from civitally.llm.alignment import within_edit_distance

_WORD_PATTERN = re.compile(r"\w+")
_HASH_BATCH_SIZE = 1 << 21
# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Shingles:
    """A text's shingle hashes in order. ``labelled`` distinguishes repeated occurrences."""

    plain: np.ndarray

    def __len__(self) -> int:
        return len(self.plain)

    @cached_property
    def labelled(self) -> np.ndarray:
        """The hash of each shingle combined with its zero-based occurrence index."""
        order = np.argsort(self.plain, kind="stable")
        ranks = np.arange(len(order))
        sorted_hashes = self.plain[order]
        run_starts = np.maximum.accumulate(
            np.where(sorted_hashes != np.roll(sorted_hashes, 1), ranks, 0)
        )
        occurrences = np.empty(len(order), np.uint64)
        occurrences[order] = ranks - run_starts
        return _mix_hashes(_mix_hashes(self.plain + occurrences))

    def digest(self) -> bytes:
        """Return a hash that is equal for texts with the same words in the same order."""
        return xxh3_128_digest(self.plain.tobytes())


@dataclass(frozen=True)
class OrderMinHash:
    """The similarity threshold and locality-sensitive hashing scheme for near-duplicate detection.

    Words are lower-cased runs of letters and digits. A text with fewer than ``shingle_words`` words
    is a single shingle, and a text with no words is compared verbatim. Similarity is
    ``1 - edit_distance / max_length``, computed over the two shingle sequences.

    Each of the ``sketches`` hash functions selects the ``sampled`` labelled shingles with the
    lowest hashes and keeps them in text order. With the defaults, two long texts with similarity
    0.8 share a sketch with probability above 0.999.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sampled: int = 3
    sketches: int = 24
    seed: int = 0

    def shingles(self, text: str) -> Shingles:
        """Return the text's hashed shingles; there is always at least one."""
        words = _WORD_PATTERN.findall(text.lower()) or [text]
        hashes = np.fromiter(
            map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
        )
        num_shingles = max(1, len(words) - self.shingle_words + 1)
        shingles = hashes[:num_shingles]
        for offset in range(1, len(words) - num_shingles + 1):
            shingles = _mix_hashes(shingles) + hashes[offset : offset + num_shingles]
        return Shingles(shingles)

    def buckets(self, shingles: Shingles) -> np.ndarray:
        """Return one LSH bucket id per sketch."""
        batch_size = max(1, _HASH_BATCH_SIZE // len(shingles))
        sample_size = min(self.sampled, len(shingles))
        positions = np.empty((self.sketches, sample_size), np.intp)
        for start in range(0, self.sketches, batch_size):
            hashes = (
                self._multipliers[start : start + batch_size, None] * shingles.labelled
            )
            for column in range(sample_size):
                positions[start : start + batch_size, column] = min_positions = (
                    hashes.argmin(axis=1)
                )
                hashes[np.arange(len(hashes)), min_positions] = np.iinfo(np.uint64).max
        buckets = self._multipliers
        for sampled_hashes in shingles.plain[np.sort(positions, axis=1)].T:
            buckets = _mix_hashes(buckets) + sampled_hashes
        return buckets.view(np.int64)

    def least_shared(self, length: int | np.ndarray) -> np.ndarray:
        """Return the minimum labelled-shingle overlap for a match, given the longer ``length``."""
        return np.ceil(length * self.similarity - 1e-9).astype(np.int64)

    def are_near(self, first: Shingles, second: Shingles) -> bool:
        """Check whether two texts meet the similarity threshold, using banded alignment."""
        length = max(len(first), len(second))
        overlap = len(
            np.intersect1d(first.labelled, second.labelled, assume_unique=True)
        )
        max_edits = length - int(self.least_shared(length))
        return within_edit_distance(
            first.plain.tolist(), second.plain.tolist(), max_edits, length - overlap
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return rng.integers(1 << 64, size=self.sketches, dtype=np.uint64) | np.uint64(1)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    product = hashes * _HASH_MULTIPLIER
    return product ^ product >> np.uint64(32)
