import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cadence.functions.factors import factorise, small_primes
from cadence.operators import factors as ops
from cadence.plans import primes
from oracle import assert_same_rows, duck

CASES = [
    (primes.prime_factors, primes.PRIME_FACTORS_SQL, False),
    (primes.distinct_primes, primes.DISTINCT_PRIMES_SQL, True),
    (primes.prime_factor_frequency, primes.PRIME_FACTOR_FREQUENCY_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, request, folder, job, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duck(path), sql, ordered=ordered)


def brute_force(n: int) -> list[int]:
    if n < 2:
        return [1]
    out, p = [], 2
    while p * p <= n:
        while n % p == 0:
            out.append(p)
            n //= p
        p += 1
    return out + ([n] if n > 1 else [])


def test_known_values_and_edges(spark):
    values = list(range(12, 18)) + list(range(123, 128)) + list(range(1234, 1238))
    values += [-1, 0, 1, None, 2**31 - 1, -(2**31)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, n int")
    got = {r.n: r.factors for r in ops.with_factors(df).collect()}
    assert got[16] == [2, 2, 2, 2] and got[126] == [2, 3, 3, 7] and got[1236] == [2, 2, 3, 103] and got[1237] == [1237]
    assert got[-1] == got[0] == got[1] == got[-(2**31)] == [1] and got[None] is None
    assert got[2**31 - 1] == [2**31 - 1]
    primes_seen = [r.p for r in ops.distinct_primes(ops.with_factors(df.where("n IS NOT NULL"))).collect()]
    assert primes_seen == [1, 2, 3, 5, 7, 13, 17, 19, 31, 41, 103, 127, 617, 1237, 2**31 - 1]


def test_frequency_counts_rows_and_occurrences(spark):
    df = spark.createDataFrame([(1, 16), (2, 16), (3, 12), (4, 0)], "id long, n int")
    got = {r.p: (r.rows, r.occurrences) for r in ops.factor_frequency(ops.with_factors(df)).collect()}
    assert got == {2: (3, 10), 3: (1, 1), 1: (1, 1)}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1), min_size=1, max_size=40))
def test_kernel_matches_brute_force(values):
    got = factorise(np.array(values, dtype=np.int64))
    for n, f in zip(values, got):
        if n < 2:
            assert f == [1]
        else:
            assert math.prod(f) == n and f == sorted(f)
            assert all(brute_force(p) == [p] for p in f if p < 10**6)


def test_kernel_on_hard_values():
    hard = [46337 * 46337, 65521 * 32749, 2**31 - 1, 2**30, 2 * 1073741789, 3 * 715827881]
    assert factorise(np.array(hard)) == [brute_force(n) for n in hard]
    assert small_primes()[-1] == 46337


def test_each_number_is_factorised_once(spark, sf_dir):
    plan = primes.distinct_primes(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_numbers_above_32_bits_are_an_error():
    with pytest.raises(ValueError, match="above"):
        factorise(np.array([65537 * 65539]))
