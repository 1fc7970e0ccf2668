"""NumPy implementation of :mod:`flockplan.functions.draws`, producing identical values for the same streams."""

import numpy as np

DRAW_BITS = 31
GENERATION_STRIDE = 1 << 40
CANDIDATE_STRIDE = 1 << 20

# Lanes (counter offsets) for a child's draws. Mutation uses PARTNER for the direction and POSITION for the gene;
# crossover uses them for the second parent and the cut point. In the first generation the lane is the gene's slot.
KIND, PARENT, PARTNER, POSITION = range(4)

# The five XXH64 primes, and the seed used by Spark's xxhash64().
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)
_SPARK_SEED = np.uint64(42)


def probability_threshold(probability: float) -> int:
    """Return the threshold that a random draw falls below with the given probability."""
    return int(probability * (1 << DRAW_BITS))


def hash_stream_ids(stream_ids: np.ndarray) -> np.ndarray:
    """Precompute stream id hashes, so each draw only has to hash in its counter."""
    state = _hash_word(stream_ids, _SPARK_SEED)
    return state ^ (state >> 32)


def draw(stream_hashes: np.ndarray, generation, candidate_no, lane) -> np.ndarray:
    """Generate ``DRAW_BITS`` random bits for each element of the broadcast arguments."""
    counter = np.atleast_1d(
        GENERATION_STRIDE * generation + CANDIDATE_STRIDE * candidate_no + lane
    )
    bits = _hash_word(counter, stream_hashes)
    bits >>= 64 - DRAW_BITS
    return bits.view(np.int64)


def below(bits: np.ndarray, limit) -> np.ndarray:
    """Scale random bits to integers in ``[0, limit)``."""
    scaled = bits * limit
    scaled >>= DRAW_BITS
    return scaled


def _hash_word(word: np.ndarray, seed) -> np.ndarray:
    """Compute XXH64 of a single 64-bit word, omitting the final xorshift, which doesn't affect the upper 32 bits.

    This runs for every draw, so it works in place, and rotates word and seed before they are broadcast together.
    """
    word = _rotate_left(word.astype(np.uint64) * _PRIME_2, 31) * _PRIME_1
    state = _rotate_left(seed + (_PRIME_5 + np.uint64(8)), 27) ^ _rotate_left(word, 27)
    state *= _PRIME_1
    state += _PRIME_4
    scratch = state >> 33
    state ^= scratch
    state *= _PRIME_2
    state ^= np.right_shift(state, 29, out=scratch)
    state *= _PRIME_3
    return state


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return (words << bits) | (words >> 64 - bits)
