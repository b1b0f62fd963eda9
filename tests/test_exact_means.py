"""Rounded means of every mart against Python's decimal arithmetic."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions.numeric import mean_r2, rounded_ratio
from orderlens.operators import marts

MEANS = {"avg_price": "price", "avg_discount": "discount_percent", "avg_rating": "rating", "avg_review_count": "review_count",
         "avg_order_val": "total_revenue", "avg_quantity": "quantity_sold"}


def decimal_mean(values: list) -> float | None:
    known = [Decimal(str(v)) for v in values if v is not None]
    return float((sum(known) / len(known)).quantize(Decimal("0.01"), ROUND_HALF_EVEN)) if known else None


@pytest.fixture(scope="module")
def processed(spark, sf01):
    return jobs.enrich_orders(spark, sf01).cache()


@pytest.fixture(scope="module")
def rows(processed):
    return processed.collect()


@pytest.mark.parametrize("shared", [False, True], ids=["alone", "shared aggregate"])
def test_means_of_every_mart(processed, rows, shared):
    tables = marts.reporting_tables(processed) if shared else {
        "int_orders_by_product": marts.int_orders_by_product(processed), "int_daily_sales": marts.int_daily_sales(processed)} | {
        name: build(processed) for name, build in marts.MART_BUILDERS.items() if name in marts.SPECS}
    for name, (keys, measures) in marts.SPECS.items():
        groups = defaultdict(list)
        for r in rows:
            groups[tuple(r[k] for k in keys)].append(r)
        means = [m for m in measures if m in MEANS]
        for r in tables[name].collect():
            for m in means:
                assert r[m] == decimal_mean([o[MEANS[m]] for o in groups[tuple(r[k] for k in keys)]]), (name, m, r)


def test_halves_signs_and_gaps(spark):
    def mean(values):
        return spark.createDataFrame([(v,) for v in values], "v double").agg(mean_r2("v").alias("m")).first().m

    assert mean([4.02, 4.03]) == 4.02 and mean([4.03, 4.04]) == 4.04 and mean([-4.02, -4.03]) == -4.02
    assert mean([None, 1.0]) == 1.0 and mean([None]) is None
    just_above = spark.range(1).select(rounded_ratio(F.lit(Decimal("40250000.0001")), F.lit(10_000_000), 2).alias("m"))
    assert just_above.first().m == 4.03
