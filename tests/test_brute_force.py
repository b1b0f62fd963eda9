"""Queries with no single reference SQL, checked against brute-force versions.

Each check recomputes the result a second, simple way (DuckDB over the same
tables, or plain Python over collected rows) or bounds the error of an
approximation against the exact value.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from compare import duck
from orderlens import jobs
from orderlens.operators import approx, bi, eda
from orderlens.operators.enrich import with_processed
from orderlens.plans import elt


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck(odd)


def _close(a, b, tol=1e-6) -> bool:
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and \
            (b is None or (isinstance(b, float) and math.isnan(b)))
    return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))


def test_rating_revenue_correlation_matches_pearson(spark, odd, odd_duck):
    got = {r.product_category: (r.n, r.corr) for r in jobs.eda_rating_revenue_corr(spark, odd).collect()}
    want = odd_duck.execute(with_processed("""
        SELECT product_category, count(*), corr(rating, total_revenue)
        FROM processed WHERE product_category IS NOT NULL GROUP BY 1""")).fetchall()
    assert set(got) == {c for c, _, _ in want}
    for c, n, corr in want:
        assert got[c][0] == n
        if n < 2 or corr is None or math.isnan(corr):
            assert got[c][1] is None, c
        else:
            assert _close(got[c][1], corr, 1e-5), (c, got[c][1], corr)


def test_overview_lists_and_counts(spark, odd, odd_duck):
    got = {r.item: r.value for r in jobs.eda_overview(spark, odd).collect()}
    rows, first, last = odd_duck.execute(with_processed(
        "SELECT count(*), min(order_date), max(order_date) FROM processed")).fetchone()
    assert got["rows"] == str(rows)
    assert got["first_date"] == str(first) and got["last_date"] == str(last)
    for item, col in [("categories", "product_category"), ("regions", "customer_region")]:
        values = [v for (v,) in odd_duck.execute(with_processed(
            f"SELECT DISTINCT {col} FROM processed WHERE {col} IS NOT NULL")).fetchall()]
        assert got[item] == "|".join(sorted(values))
    nulls = {k[5:]: int(v) for k, v in got.items() if k.startswith("null:")}
    assert nulls and all(n > 0 for n in nulls.values())
    for col, n in nulls.items():
        (want,) = odd_duck.execute(with_processed(
            f"SELECT count(*) FROM processed WHERE {col} IS NULL")).fetchone()
        assert n == want, col


def test_star_join_attaches_each_marts_row(spark, odd):
    star = jobs.star_join(spark, odd).collect()
    stg = jobs.stg_orders(spark, odd)
    assert len(star) == stg.count()
    cat = {r.product_category: r.revenue_share_pct for r in jobs.mart_category(spark, odd).collect()}
    reg = {r.customer_region: r.total_revenue for r in jobs.mart_region(spark, odd).collect()}
    pay = {r.payment_method: r.total_revenue for r in jobs.mart_payment(spark, odd).collect()}
    mon = {(r.year, r.month): (r.total_revenue, r.mom_growth_pct)
           for r in jobs.mart_monthly_trend(spark, odd).collect()}
    cr = {(r.product_category, r.customer_region): r.total_revenue
          for r in jobs.mart_category_region(spark, odd).collect()}
    for r in star:
        assert r.cat_revenue_share_pct == cat.get(r.product_category)
        assert r.region_total_revenue == reg.get(r.customer_region)
        assert r.payment_total_revenue == pay.get(r.payment_method)
        assert (r.month_total_revenue, r.month_mom_growth_pct) == mon.get((r.year, r.month), (None, None))
        assert r.catreg_total_revenue == cr.get((r.product_category, r.customer_region))


def _selected(row, slicers: dict, ignore: set) -> bool:
    for slicer, values in slicers.items():
        if slicer in ignore:
            continue
        v = str(row["year"]) if slicer == "year" and row["year"] is not None else row[slicer]
        if v is None or v not in values:
            return False
    return True


def test_time_measures_by_selection_brute_force(spark, odd):
    stg = [r.asDict() for r in jobs.stg_orders(spark, odd).collect()]
    selections: dict = defaultdict(lambda: defaultdict(list))
    for pick in jobs.read_input(spark, odd, "slicer_picks").collect():
        selections[pick.selection_id][pick.slicer].append(pick.picked_value.strip())
    got = {(r.selection_id, r.year, r.month): r for r in jobs.bi_time_measures_by_selection(spark, odd).collect()}
    expected_keys = set()
    for sid, slicers in [(None, {})] + list(selections.items()):
        monthly: dict = defaultdict(float)
        for row in stg:
            if row["year"] is not None and _selected(row, slicers, bi.TIME_SLICERS):
                monthly[(row["year"], row["month"])] += row["total_revenue"]
        years = {y for y, _ in monthly}
        for (y, m), revenue in monthly.items():
            if "year" in slicers and str(y) not in slicers["year"]:
                continue
            if "quarter" in slicers and f"Q{(m + 2) // 3}" not in slicers["quarter"]:
                continue
            expected_keys.add((sid, y, m))
            r = got[(sid, y, m)]
            assert _close(r.revenue, revenue), (sid, y, m)
            assert _close(r.prev_year_revenue, monthly.get((y - 1, m))), (sid, y, m)
            assert _close(r.prev_month_revenue, monthly.get((y, m - 1))), (sid, y, m)
            cumulative = sum(v for (yy, mm), v in monthly.items() if yy <= y and mm <= m)
            assert _close(r.cumulative_revenue, cumulative), (sid, y, m)
        assert years or sid is not None
    assert set(got) == expected_keys


def _rank_fraction(values: list[float], x: float) -> tuple[float, float]:
    below = sum(1 for v in values if v < x)
    at_most = sum(1 for v in values if v <= x)
    return below / len(values), at_most / len(values)


def test_approximate_quantiles_stay_within_their_rank_error(spark, sf01):
    clean = jobs.clean_orders(spark, sf01)
    prices = [r[0] for r in clean.select("price").collect() if r[0] is not None]
    revenues = [r[0] for r in clean.select("total_revenue").collect() if r[0] is not None]
    q = jobs.approx_price_quintiles(spark, sf01).first()
    slack = 2.0 / approx.ACCURACY + 1.0 / len(prices)
    assert q.price_min == min(prices) and q.price_max == max(prices)
    for p, name in zip([0.2, 0.4, 0.6, 0.8], ["price_q20", "price_q40", "price_q60", "price_q80"]):
        lo, hi = _rank_fraction(prices, q[name])
        assert lo - slack <= p <= hi + slack, (name, lo, hi)
    lo, hi = _rank_fraction(revenues, q.revenue_q80)
    assert lo - slack <= 0.8 <= hi + slack

    processed = jobs.enrich_orders(spark, sf01)
    for r in jobs.approx_describe_quartiles(spark, sf01).collect():
        values = [x[0] for x in processed.select(r.column_name).collect()
                  if x[0] is not None and not math.isnan(x[0])]
        assert r["count"] == len(values) and r["min"] == min(values) and r["max"] == max(values)
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            lo, hi = _rank_fraction(values, r[name])
            assert lo - slack <= p <= hi + slack, (r.column_name, name)


def test_approximate_distinct_products_within_error(spark, sf01):
    clean = jobs.clean_orders(spark, sf01)
    exact = defaultdict(set)
    for r in clean.select("product_category", "product_id").collect():
        if r.product_id is not None:
            exact[r.product_category].add(r.product_id)
            exact["__all__"].add(r.product_id)
    got = jobs.approx_unique_products(spark, sf01).collect()
    assert len(got) == len({r.product_category for r in clean.select("product_category").collect()}) + 1
    for r in got:
        want = len(exact["__all__" if r.product_category is None else r.product_category])
        assert abs(r.unique_products - want) <= max(2, 4 * approx.DISTINCT_RSD * want), (r, want)


def test_stored_tables_hold_each_querys_rows(spark, odd):
    counts = {r.table_name: r.row_count for r in jobs.load_marts_build(spark, odd).collect()}
    assert list(counts) == elt.LOAD_TABLES
    for name in elt.LOAD_TABLES:
        assert counts[name] == getattr(jobs, name)(spark, odd).count(), name
    report = {r.table_name: r.row_count for r in jobs.eda_report(spark, odd).collect()}
    assert set(report) == set(eda.EDA_TABLES)
    for name in eda.EDA_TABLES:
        assert report[name] == getattr(jobs, name)(spark, odd).count(), name


def _strict_fields(line: str) -> list[str] | None:
    """Fields of one CSV line by the feed's rules, or None when its quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, text = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        text.append('"')
                        j += 2
                        continue
                    break
                text.append(line[j])
                j += 1
            fields.append("".join(text))
            i = j + 1
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(line[i:j])
            i = j
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1


def _cast(text: str | None, kind: str):
    """(value, ok) of a field's text as the column's type."""
    if text is None or kind == "string":
        return text, True
    try:
        value = float(text)
    except ValueError:
        return None, False
    if kind == "double":
        return value, True
    try:
        return int(text), True
    except ValueError:
        return (int(value), True) if value.is_integer() else (None, False)


def test_feed_rows_match_a_plain_python_parser(spark, odd):
    from orderlens.functions.text import MISSING_TOKENS
    from orderlens.schema import SOURCE_COLUMNS, SOURCE_TYPES

    kinds = {c: ("string" if SOURCE_TYPES[c].simpleString() == "string" else
                 "long" if SOURCE_TYPES[c].simpleString() == "bigint" else "double") for c in SOURCE_COLUMNS}
    lines = jobs.read_input(spark, odd, "order_feed_lines").collect()
    headers = {r.file_name: [f.strip() for f in _strict_fields(r.line) or []] for r in lines if r.line_no == 1}
    want = []
    for r in lines:
        if r.line_no == 1 or not r.line.strip():
            continue
        fields = _strict_fields(r.line)
        header = headers.get(r.file_name)
        if fields is None or header is None or len(fields) != len(header):
            continue
        row, ok = [], True
        for c in SOURCE_COLUMNS:
            text = fields[header.index(c)] if c in header else None
            text = None if text in MISSING_TOKENS else text
            value, good = _cast(text, kinds[c])
            ok = ok and good
            row.append(value)
        if ok:
            want.append(tuple(row) + (r.file_name, r.line_no))
    got = [tuple(r) for r in jobs.feed_csv_ingest(spark, odd).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_refresh_tables_equal_the_individual_queries(spark, odd):
    processed = jobs.enrich_orders(spark, odd)
    built = elt.build_load_tables(processed)
    for name in elt.LOAD_TABLES:
        one = getattr(jobs, name)(spark, odd)
        shared = built[name]
        assert shared.columns == one.columns, name
        assert shared.exceptAll(one).count() == 0 and one.exceptAll(shared).count() == 0, name
