"""Prime factorisation of a 32-bit integer column.

Trial division by every prime up to sqrt(2^31) (4,792 primes) factors any
32-bit value. The work is a tight numeric loop, which Spark's higher-order
array functions would run interpreted, once per row and candidate. Instead a
vectorised Pandas UDF divides a whole Arrow batch at once: for each prime it
keeps dividing the rows that are still divisible, and drops rows from the
active set as soon as the prime's square exceeds what is left of them.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the tasks, so executors need not have the
# package installed to run the factorisation UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest value that must be factorised (the 32-bit range).
INT32_MAX = 2**31 - 1


_PRIMES: dict[int, np.ndarray] = {}


def small_primes(limit: int = 46341) -> np.ndarray:
    """All primes <= limit, by the sieve of Eratosthenes (limit^2 > 2^31 - 1); cached per process."""
    if limit not in _PRIMES:
        sieve = np.ones(limit + 1, dtype=bool)
        sieve[:2] = False
        for p in range(2, int(limit**0.5) + 1):
            if sieve[p]:
                sieve[p * p :: p] = False
        _PRIMES[limit] = np.flatnonzero(sieve).astype(np.int64)
    return _PRIMES[limit]


def factorise(values: np.ndarray) -> list[list[int]]:
    """Ascending prime factors, with repeats, of every 32-bit value; values < 2 give [1]."""
    values = np.asarray(values, dtype=np.int64)
    if values.size and values.max() > INT32_MAX:
        raise ValueError(f"cannot factorise {values.max()}: above {INT32_MAX}")
    rest = values.copy()
    rest[values < 2] = 1
    rows: list[np.ndarray] = []
    found: list[np.ndarray] = []
    active = np.flatnonzero(rest > 1)
    for p in small_primes():
        if active.size == 0:
            break
        active = active[p * p <= rest[active]]
        if active.size == 0:
            break
        hit = active[rest[active] % p == 0]
        while hit.size:
            rows.append(hit)
            found.append(np.full(hit.size, p, dtype=np.int64))
            rest[hit] //= p
            hit = hit[rest[hit] % p == 0]
    # What is left above 1 has no factor up to its square root: a prime, and
    # larger than every factor already taken from its row.
    left = np.flatnonzero(rest > 1)
    rows.append(left)
    found.append(rest[left])
    row_idx = np.concatenate(rows) if rows else np.empty(0, dtype=np.int64)
    factor = np.concatenate(found) if found else np.empty(0, dtype=np.int64)
    order = np.lexsort((factor, row_idx))
    row_idx, factor = row_idx[order], factor[order]
    bounds = np.searchsorted(row_idx, np.arange(values.size + 1))
    out = [factor[bounds[i] : bounds[i + 1]].tolist() for i in range(values.size)]
    for i in np.flatnonzero(values < 2):
        out[i] = [1]
    return out


@F.pandas_udf(T.ArrayType(T.LongType()))
def _prime_factors_udf(n: pd.Series) -> pd.Series:
    present = n.notna().to_numpy()
    result = pd.Series([None] * len(n), dtype=object, index=n.index)
    if present.any():
        lists = factorise(n[present].astype(np.int64).to_numpy())
        result[present] = pd.Series(lists, index=n.index[present], dtype=object)
    return result


def prime_factors(n: str | Column = "n") -> Column:
    """array<bigint> of the prime factors of an int column; [1] for n < 2, null for null."""
    c = F.col(n) if isinstance(n, str) else n
    return _prime_factors_udf(c.cast("long"))
