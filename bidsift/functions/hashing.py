"""Seeded hashes used instead of random numbers to keep results deterministic across reruns and task retries."""


def shuffle_hash(key: str, seed: int | str) -> str:
    """Return an MD5 hex digest for sorting keys in a pseudorandom order that any SQL engine can reproduce."""
    return f"md5(concat('{seed}:', CAST({key} AS STRING)))"


def uniform_hash(key: str, seed: int) -> str:
    """Hash the key to a uniformly distributed double in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({seed}L, {key}), 11) / {2**53}D)"
