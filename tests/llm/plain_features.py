"""Reference feature hashing for the two classifiers, computed one word at a time with Python integers."""

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def bucket(hash_value: int, n_buckets: int) -> int:
    return 1 + (hash_value // 2**32) * (n_buckets - 1) // 2**32


def compute_ngram_buckets(word: str, lengths, n_buckets: int) -> list[int]:
    """Return the hash bucket of each character n-gram in the space-padded word, skipping single-space n-grams."""

    def hash_ngram(ngram: str) -> int:
        value = _HASH_MULTIPLIER
        for character in ngram:
            value = (value ^ ord(character)) * _HASH_MULTIPLIER % 2**64
            value ^= value // 2**32
        return value

    padded = f" {word} "
    ngrams = [
        padded[start : start + length]
        for length in lengths
        for start in range(len(padded) - length + 1)
    ]
    return [bucket(hash_ngram(ngram), n_buckets) for ngram in ngrams if ngram != " "]
