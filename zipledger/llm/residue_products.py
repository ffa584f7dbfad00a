"""Exact products of integer matrices in single precision, by residues.

Each matrix is taken modulo several small primes.  Products of residues are
small enough to add up exactly in single precision, where matrix products are
fastest.  The signed result follows from its residues by the Chinese remainder
theorem, as long as it is smaller than half the product of the primes.
"""

from __future__ import annotations

import math

import numpy as np

# Sums of products stay exact in single precision below this.
EXACT_SUM = 1 << 24
# Products of residues that are added up at once.
TERMS_AT_ONCE = 64
# The largest residue to either side of zero whose products add up exactly.
LARGEST_RESIDUE = math.isqrt((EXACT_SUM - 1) // TERMS_AT_ONCE)
# Results are put together in 64 bits, so the primes' product must fit twice.
LARGEST_RESULT = (1 << 61) - 1


def is_prime(number: int) -> bool:
    return number > 1 and all(number % factor for factor in range(2, math.isqrt(number) + 1))


def moduli_for(largest: int) -> list[int]:
    """The largest usable primes whose product exceeds twice ``largest``."""
    if largest > LARGEST_RESULT:
        raise OverflowError(f"inner products of up to {largest} are too large")
    chosen: list[int] = []
    candidate = 2 * LARGEST_RESIDUE + 1
    while math.prod(chosen) <= 2 * largest:
        while not is_prime(candidate):
            candidate -= 1
        chosen.append(candidate)
        candidate -= 1
    return chosen


def centred(values: np.ndarray, modulus: int) -> np.ndarray:
    """Residues between minus and plus half the modulus."""
    half = modulus // 2
    return (values + half) % modulus - half


class ResidueMatrix:
    """Integer rows, kept as single-precision residues for each prime."""

    def __init__(self, rows: np.ndarray, moduli: list[int]):
        self.moduli = moduli
        self.parts = [centred(rows, modulus).astype(np.float32) for modulus in moduli]

    def times(self, other: ResidueMatrix, first: int, stop: int) -> np.ndarray:
        """Exact inner products of all own rows with the other's rows ``first`` to ``stop - 1``."""
        total = np.zeros((len(self.parts[0]), stop - first), np.int64)
        base = 1
        for modulus, own, others in zip(self.moduli, self.parts, other.parts):
            residues = np.zeros(total.shape, np.int64)
            for start in range(0, own.shape[1], TERMS_AT_ONCE):
                terms = slice(start, start + TERMS_AT_ONCE)
                residues += (own[:, terms] @ others[first:stop, terms].T).astype(np.int64)
            # The next digit in the mixed-radix form of the result.
            digit = centred((residues - total) % modulus * pow(base, -1, modulus), modulus)
            total += digit * base
            base *= modulus
        return total
