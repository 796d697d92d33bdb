import pytest

from cadence.operators import sales as ops
from cadence.plans import sales
from cadence.sources.schemas import YEARLY_SALES
from cadence.sources.tables import table_from_records
from oracle import assert_same_rows, duck

CASES = [
    (sales.sales_year_total, sales.YEAR_TOTAL_SQL, True),
    (sales.sales_best_year, sales.BEST_YEAR_SQL, True),
    (sales.sales_best_record, sales.BEST_RECORD_SQL, True),
    (sales.sales_totals_by_year, sales.TOTALS_BY_YEAR_SQL, False),
    (sales.sales_sources_union, sales.ALL_SOURCES_TWICE_SQL, False),
    (sales.sales_source_share, sales.SOURCE_SHARE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, request, folder, job, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duck(path), sql, ordered=ordered)


FIRST = [(2015, 325), (2016, 100), (2017, 15), (2018, 1000), (2019, 50), (2020, 750), (2021, 950), (2022, 400)]
SECOND = [(2016, 250), (2016, 350), (2017, 600), (2017, 400), (2019, 75), (2020, 225)]


@pytest.fixture
def records(spark):
    rows = [("first", y, e) for y, e in FIRST] + [("second", y, e) for y, e in SECOND]
    return table_from_records(spark, rows, YEARLY_SALES)


def test_one_source_alone(records):
    first = ops.from_sources(records, ["first"])
    assert ops.year_total(first, 2019).collect()[0].sales_sum == 50
    assert tuple(ops.best_record(first).collect()[0]) == ("first", 2018, 1000)


def test_both_sources_together(records):
    assert ops.year_total(records, 2019).collect()[0].sales_sum == 125
    assert tuple(ops.best_year(records).collect()[0]) == (2017, 1015)
    assert ops.year_total(records, 1999).count() == 0


def test_union_keeps_overlap_twice(records):
    both = ops.union_sources(records, ["first", "second"], ["second"])
    assert both.count() == len(FIRST) + 2 * len(SECOND)


def test_totals_count_records_and_sources(records):
    got = {r.year: r for r in ops.totals_by_year(records).collect()}
    assert (got[2016].total_euros, got[2016].records, got[2016].sources) == (700, 3, 2)


def test_shares_add_up_per_year(records):
    rows = ops.source_shares(records).collect()
    by_year = {}
    for r in rows:
        by_year.setdefault(r.year, []).append(r.share)
    assert all(abs(sum(v) - 1.0) < 1e-12 for v in by_year.values())
    assert {r.source: r.share for r in rows if r.year == 2019} == {"first": 50 / 125, "second": 75 / 125}
