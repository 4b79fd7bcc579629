"""Deterministic random values that depend only on a seed and a row's key.

Unlike `rand`, they are stable across task retries and repartitioning. The hash is salted with
`purpose`, so splitting, sampling and shuffling with the same seed are independent.
"""

from __future__ import annotations

from math import factorial

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this mean, Poisson sampling uses a normal approximation instead of an inverse CDF search.
MAX_EXACT_POISSON_MEAN = 100
# The first steps of the search resolve nearly all rows and are unrolled so that Spark codegen can compile them.
UNROLLED_STEPS = 8


def random_int64(seed: int | Column, purpose: str, *keys: str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(purpose), F.lit(seed), *keys)


def uniform(seed: int | Column, purpose: str, *keys: str) -> Column:
    """Return a uniformly distributed value strictly between 0 and 1."""
    return (F.shiftrightunsigned(random_int64(seed, purpose, *keys), 12) + 0.5) / float(
        1 << 52
    )


def poisson(mean: str, first_uniform: str, second_uniform: str) -> Column:
    """Sample a Poisson count, given the columns holding its mean and two independent uniform values."""
    terms = [
        f"pow({mean}, {count}) / {factorial(count)}" for count in range(UNROLLED_STEPS)
    ]
    unrolled_cases = " ".join(
        f"WHEN {first_uniform} <= exp(-{mean}) * ({' + '.join(terms[: count + 1])}) THEN {count}L"
        for count in range(UNROLLED_STEPS)
    )
    inverse_cdf_search = f"""
        aggregate(
            sequence(1, int({mean} + 8 * sqrt({mean}) + 8)),
            named_struct('count', 0L, 'mass', exp(-{mean}), 'rest', {first_uniform}),
            (walk, k) -> if(
                walk.rest <= walk.mass,
                walk,
                named_struct('count', bigint(k), 'mass', walk.mass * {mean} / k, 'rest', walk.rest - walk.mass)),
            walk -> walk.count)"""
    standard_normal = (
        f"sqrt(-2 * ln({first_uniform})) * cos(2 * pi() * {second_uniform})"
    )
    normal_approx = (
        f"greatest(0L, bigint(rint({mean} + sqrt({mean}) * {standard_normal})))"
    )
    return F.expr(
        f"CASE WHEN {mean} > {MAX_EXACT_POISSON_MEAN} THEN {normal_approx} {unrolled_cases} ELSE {inverse_cdf_search} END"
    )
