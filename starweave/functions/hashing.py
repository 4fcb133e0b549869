"""Hash families for MinHash. Each hash function maps a user index to a 64-bit value."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNATURE_LENGTH = 30

# Multipliers, offsets and modulus of the classic family. Stored signatures depend on them.
CLASSIC_MULTIPLIERS = (
    283,
    293,
    307,
    311,
    313,
    317,
    331,
    337,
    347,
    349,
    353,
    359,
    367,
    373,
    379,
    389,
    397,
    401,
    409,
    419,
    421,
    431,
    433,
    439,
    443,
    449,
    479,
    487,
    491,
    499,
)
CLASSIC_OFFSETS = (
    983,
    953,
    947,
    941,
    937,
    929,
    911,
    907,
    887,
    883,
    881,
    877,
    853,
    839,
    829,
    827,
    823,
    821,
    811,
    809,
    797,
    787,
    773,
    769,
    761,
    757,
    751,
    743,
    739,
    733,
)
CLASSIC_MODULUS = 11270

_MERSENNE_31 = 2**31 - 1


@dataclass(frozen=True)
class AffineHashes:
    """Hash functions of the form ``(multiplier * x + offset) mod modulus``."""

    multipliers: tuple[int, ...]
    offsets: tuple[int, ...]
    modulus: int

    def expressions(self, index_col: str) -> list[str]:
        # Apply the modulus first so that the product cannot overflow 64 bits for any user count.
        reduced = f"pmod(`{index_col}`, {self.modulus}L)"
        return [
            f"({multiplier}L * {reduced} + {offset}L) % {self.modulus}L"
            for multiplier, offset in zip(self.multipliers, self.offsets, strict=True)
        ]


@dataclass(frozen=True)
class SeededHashes:
    """xxHash64 with a different seed per function. Collisions between users are negligible."""

    length: int = SIGNATURE_LENGTH

    def expressions(self, index_col: str) -> list[str]:
        return [f"xxhash64({seed}, `{index_col}`)" for seed in range(self.length)]


HashFamily = AffineHashes | SeededHashes


def make_wide_hashes(num_hashes: int = SIGNATURE_LENGTH) -> AffineHashes:
    """Build affine hashes modulo 2^31 - 1, reproducible on any system with 64-bit integers."""
    seeds = range(1, num_hashes + 1)
    return AffineHashes(
        multipliers=tuple(
            1 + (1103515245 * k**3 + 12345) % (_MERSENNE_31 - 1) for k in seeds
        ),
        offsets=tuple((1664525007 * k**2 + 1013904223) % _MERSENNE_31 for k in seeds),
        modulus=_MERSENNE_31,
    )


CLASSIC_HASHES = AffineHashes(CLASSIC_MULTIPLIERS, CLASSIC_OFFSETS, CLASSIC_MODULUS)
WIDE_HASHES = make_wide_hashes()
SEEDED_HASHES = SeededHashes()


def minhash(index_col: str, family: HashFamily) -> Column:
    """Aggregate ``index_col`` into a MinHash signature: the minimum of each hash function."""
    min_exprs = ", ".join(
        f"min({hash_expr})" for hash_expr in family.expressions(index_col)
    )
    return F.expr(f"array({min_exprs})")
