"""Detect repeated blocks of word ids using number-theoretic transforms (NTT).

A block matches at an offset if the sum of squared differences there is zero. That sum expands into two prefix
sums of squares and one cross-correlation, and the NTT computes the correlation for all offsets at once (Clifford
and Clifford, "Simple Deterministic Wildcard Matching", 2007). All arithmetic is on integers, so there is no rounding
error. Every array holds one block per column.
"""

from functools import cache

import numpy as np

# Primes of the form c * 2**24 + 1, each mapped to a primitive root. Their product exceeds any possible sum.
PRIMITIVE_ROOTS = {469_762_049: 3, 167_772_161: 3, 754_974_721: 11}
MAX_NTT_LENGTH = 1 << 24


def find_repeated_blocks(blocks: np.ndarray) -> np.ndarray:
    """Return a mask whose ``[d, k]`` entry is true if block ``k`` repeats ``size + d`` positions later.

    Blocks are consecutive and their ``size`` is a power of two. The last two only serve as the search window for
    earlier blocks. A sum that is zero modulo one prime is rechecked modulo the next, until the product of the primes
    exceeds the largest possible sum.
    """
    first_prime, *remaining_primes = PRIMITIVE_ROOTS
    is_match = sum_squared_differences(blocks, first_prime) == 0
    max_sum = len(blocks) * int(np.ptp(blocks)) ** 2
    modulus = first_prime
    for prime in remaining_primes:
        candidates = np.flatnonzero(is_match.any(axis=0))
        if modulus > max_sum or not len(candidates):
            break
        recheck_indices = np.unique(candidates[:, None] + np.arange(3))
        is_match[:, recheck_indices[:-2]] &= (
            sum_squared_differences(blocks.take(recheck_indices, axis=1), prime) == 0
        )
        modulus *= prime
    return is_match


def sum_squared_differences(blocks: np.ndarray, prime: int) -> np.ndarray:
    """Return each block's sum of squared differences at each offset into the next two blocks, modulo ``prime``."""
    size = len(blocks)
    blocks = _reduce_mod(blocks, prime)
    spectra = transform(np.concatenate([blocks, np.zeros_like(blocks)]), prime)
    # A window is two blocks, the second shifted by half the transform length, which negates the odd frequencies.
    windows = spectra[:, 1:-1] + spectra[:, 2:] * np.resize([1, -1], (2 * size, 1))
    # Reversing the frequencies turns the convolution into a correlation, and the forward transform into its inverse.
    products = _reduce_mod(spectra[:, :-2] * windows[-np.arange(2 * size)], prime)
    twice_correlation = transform(products, prime)[:size] * pow(size, -1, prime)

    squares = _reduce_mod(blocks * blocks, prime)
    prefix_sums = np.cumsum(squares, axis=0) - squares
    block_sums = prefix_sums[-1] + squares[-1]
    return _reduce_mod(
        block_sums[:-2]
        + block_sums[1:-1]
        - prefix_sums[:, 1:-1]
        + prefix_sums[:, 2:]
        - twice_correlation,
        prime,
    )


def transform(columns: np.ndarray, prime: int) -> np.ndarray:
    """Compute the NTT of each column of residues. The column length must be a power of two."""
    if len(columns) > MAX_NTT_LENGTH:
        raise ValueError(
            f"These primes allow transforms of at most {MAX_NTT_LENGTH} numbers."
        )
    # Axes: frequency, interleaved subsequence, column. Each butterfly stage merges pairs of subsequences.
    spectra = columns[None]
    while spectra.shape[1] > 1:
        even, odd = np.split(spectra, 2, axis=1)
        twiddled = _reduce_mod(
            odd * _roots_of_unity(2 * len(spectra), prime)[:, None, None], prime
        )
        # Lazy reduction: sums grow by at most one prime per stage, so their products with the roots still fit in int64.
        spectra = np.empty((2 * len(even), *even.shape[1:]), np.int64)
        np.add(even, twiddled, out=spectra[: len(even)])
        np.subtract(even, twiddled, out=spectra[len(even) :])
    return _reduce_mod(spectra[:, 0], prime)


@cache
def _roots_of_unity(order: int, prime: int) -> np.ndarray:
    """Return the first ``order / 2`` powers of a root of unity of the given ``order``, as zero-centered residues."""
    root = pow(PRIMITIVE_ROOTS[prime], (prime - 1) // order, prime)
    powers = np.ones(1, np.int64)
    while 2 * len(powers) < order:
        powers = np.concatenate(
            [powers, powers * pow(root, len(powers), prime) % prime]
        )
    return np.where(2 * powers > prime, powers - prime, powers)


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Return ``values`` modulo ``prime``. In NumPy, floor division by a constant is several times faster than ``%``."""
    multiples = values // prime
    multiples *= prime
    return np.subtract(values, multiples, out=multiples)
