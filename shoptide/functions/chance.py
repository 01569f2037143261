"""Deterministic random sampling based on a hash of the row key.

Results do not depend on row order or partitioning, so they are stable across reruns and retries.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import add, mul

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

DOUBLE_BITS = 53
# Each attempt is accepted with probability above 0.45, so all fail once in 10**20 samples.
POISSON_MAX_ATTEMPTS = 80
# Stirling's series is evaluated at k + 1 plus this shift, where it is accurate to 11 digits.
STIRLING_SHIFT = 8
# The Poisson(1) CDF, truncated where it becomes indistinguishable from 1 in double precision.
UNIT_POISSON_CDF = list(accumulate(1 / math.e / math.factorial(k) for k in range(18)))


def random_bucket(key_columns: Sequence[str], num_buckets: int, seed: int) -> Column:
    """Hash the key to a uniformly distributed bucket in ``0 .. num_buckets - 1``."""
    return pmod(xxhash64(lit(seed), *key_columns), num_buckets).cast("int")


def uniform(key_columns: Sequence[Column | str], seed: int) -> Column:
    """Hash the key to a uniformly distributed value in [0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *key_columns), 64 - DOUBLE_BITS)
    return bits / 2.0**DOUBLE_BITS


def poisson(mean: Column, uniform_sample: Column) -> Column:
    """Convert a :func:`uniform` sample to an exact Poisson sample, for any integer ``mean`` >= 1.

    Poisson samples are additive. The Poisson(1) component, which is all that most rows need, comes
    from a CDF lookup table. The remainder is sampled at a cost that does not grow with the mean.
    """
    unit_sample = reduce(
        add,
        ((uniform_sample >= threshold).cast("long") for threshold in UNIT_POISSON_CDF),
    )
    return unit_sample + when(
        mean > 1, _poisson_by_rejection(mean - 1, uniform_sample)
    ).otherwise(0)


def _poisson_by_rejection(mean: Column, uniform_sample: Column) -> Column:
    """Draw an exact Poisson sample using the ratio-of-uniforms method (Stadlober, 1990)."""
    centre = mean + 0.5
    half_width = sqrt(centre * 2 / math.e) + 1.5 - math.sqrt(3 / math.e)

    def try_sample(acc: Column, attempt: Column) -> Column:
        u = 1 - uniform([uniform_sample, attempt], 1)
        v = 2 * uniform([uniform_sample, attempt], 2) - 1
        candidate = array(floor(centre + half_width * v / u))
        accepted = F.filter(
            candidate,
            lambda k: (k >= 0) & (2 * log(u) <= _poisson_log_pmf_ratio(k, mean)),
        )
        return coalesce(acc, get(accepted, 0))

    attempts = sequence(lit(1), lit(POISSON_MAX_ATTEMPTS))
    return aggregate(attempts, lit(None).cast("long"), try_sample)


def _poisson_log_pmf_ratio(k: Column, mean: Column) -> Column:
    """Compute ln(P(k) / P(mean)), rearranged to avoid catastrophic cancellation."""
    k, mean = k.cast("double"), mean.cast("double")
    x = k + STIRLING_SHIFT + 1
    m = mean + STIRLING_SHIFT + 1
    shift_correction = reduce(
        mul, ((k + step) / (mean + step) for step in range(1, STIRLING_SHIFT + 1))
    )

    def stirling_series(z: Column) -> Column:
        square = z * z
        return (
            1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / square) / square) / square
        ) / z

    linear = (k - mean) * (1 - log1p((STIRLING_SHIFT + 1) / mean))
    return (
        linear
        - (x - 0.5) * log1p((k - mean) / m)
        - stirling_series(x)
        + stirling_series(m)
        + log(shift_correction)
    )
