"""Deterministic pseudorandom values derived from a seed, a salt and the row key.

`rand()` depends on row order within partitions, so its output can change when an executor is lost
or the input is partitioned differently. Hashing the key avoids this.
"""

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.sql_text import double, quoted

_MANTISSA_BITS = 53
# The probability that a Poisson(1) count exceeds this is below the resolution of `uniform`.
_MAX_POISSON_COUNT = 18


def random_long(seed: int, salt: str, *key: Column | str) -> Column:
    """Return a random 64-bit integer. Distinct values of a single bigint key never collide."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key)


def random_below(upper_bound: int, seed: int, salt: str, *key: Column | str) -> Column:
    """Return a random integer in [0, `upper_bound`)."""
    return F.pmod(random_long(seed, salt, *key), F.lit(upper_bound))


def uniform(seed: int, salt: str, *key: Column | str) -> Column:
    """Return a uniform random double in [0, 1)."""
    bits = F.shiftrightunsigned(random_long(seed, salt, *key), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def poisson_count(uniform_column: str) -> Column:
    """Convert a uniform value to a Poisson(1) count, the row's weight in a bootstrap sample."""
    pmf = (math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT))
    branches = " ".join(
        f"WHEN {quoted(uniform_column)} < {double(cdf)} THEN {count}"
        for count, cdf in enumerate(itertools.accumulate(pmf))
    )
    return F.expr(f"CASE {branches} ELSE {_MAX_POISSON_COUNT} END")
