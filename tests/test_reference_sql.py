"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import differences, duck
from orderlens import jobs
from orderlens.operators import bi, categories, cleaning, eda, enrich, history, margin, marts, quality
from orderlens.plans import elt

CASES = {
    "dedup_keep_first": cleaning.DEDUP_KEEP_FIRST_SQL,
    "clean_orders": cleaning.CLEAN_ORDERS_SQL,
    "clean_audit": cleaning.CLEAN_AUDIT_SQL,
    "segment_thresholds": enrich.SEGMENT_THRESHOLDS_SQL,
    "enrich_orders": enrich.ENRICH_ORDERS_SQL,
    "stg_orders": marts.STG_ORDERS_SQL,
    "int_orders_by_product": marts.INT_ORDERS_BY_PRODUCT_SQL,
    "int_daily_sales": marts.INT_DAILY_SALES_SQL,
    "mart_kpis": marts.MART_KPIS_SQL,
    "mart_category": marts.MART_CATEGORY_SQL,
    "mart_region": marts.MART_REGION_SQL,
    "mart_payment": marts.MART_PAYMENT_SQL,
    "mart_monthly_trend": marts.MART_MONTHLY_TREND_SQL,
    "mart_quarterly": marts.MART_QUARTERLY_SQL,
    "mart_category_region": marts.MART_CATEGORY_REGION_SQL,
    "mart_discount_analysis": marts.MART_DISCOUNT_ANALYSIS_SQL,
    "mart_rating_analysis": marts.MART_RATING_ANALYSIS_SQL,
    "mart_price_segment": marts.MART_PRICE_SEGMENT_SQL,
    "mart_category_monthly": marts.MART_CATEGORY_MONTHLY_SQL,
    "mart_top_products": marts.MART_TOP_PRODUCTS_SQL,
    "mart_margin": margin.MART_MARGIN_SQL,
    "monthly_revenue_restatement": history.MONTHLY_REVENUE_RESTATEMENT_SQL,
    "order_revision_history": history.ORDER_REVISION_HISTORY_SQL,
    "category_name_normalization": categories.CATEGORY_NAME_NORMALIZATION_SQL,
    "clean_rejects": cleaning.CLEAN_REJECTS_SQL,
    "eda_describe": eda.EDA_DESCRIBE_SQL,
    "eda_revenue_by_category": eda.EDA_REVENUE_BY_CATEGORY_SQL,
    "eda_revenue_by_region": eda.EDA_REVENUE_BY_REGION_SQL,
    "eda_monthly_revenue": eda.EDA_MONTHLY_REVENUE_SQL,
    "eda_payment_share": eda.EDA_PAYMENT_SHARE_SQL,
    "eda_discount_impact": eda.EDA_DISCOUNT_IMPACT_SQL,
    "eda_category_region_pivot": eda.EDA_CATEGORY_REGION_PIVOT_SQL,
    "eda_rating_histogram": eda.EDA_RATING_HISTOGRAM_SQL,
    "eda_price_histogram": eda.EDA_PRICE_HISTOGRAM_SQL,
    "eda_revenue_by_rating_segment": eda.EDA_REVENUE_BY_RATING_SEGMENT_SQL,
    "eda_revenue_by_price_segment": eda.EDA_REVENUE_BY_PRICE_SEGMENT_SQL,
    "eda_quarterly_revenue": eda.EDA_QUARTERLY_REVENUE_SQL,
    "top_by_revenue": eda.TOP_BY_REVENUE_SQL,
    "distinct_values": eda.DISTINCT_VALUES_SQL,
    "eda_insights": eda.EDA_INSIGHTS_SQL,
    "eda_busiest_region": eda.EDA_BUSIEST_REGION_SQL,
    "dq_expectations": quality.DQ_EXPECTATIONS_SQL,
    "raw_quality_report": quality.RAW_QUALITY_REPORT_SQL,
    "processed_quality_report": quality.PROCESSED_QUALITY_REPORT_SQL,
    "bi_measures": bi.BI_MEASURES_SQL,
    "bi_revenue_yoy": bi.BI_REVENUE_YOY_SQL,
    "bi_revenue_mom": bi.BI_REVENUE_MOM_SQL,
    "bi_revenue_share": bi.BI_REVENUE_SHARE_SQL,
    "bi_cumulative_revenue": bi.BI_CUMULATIVE_REVENUE_SQL,
    "slicer_filter": bi.SLICER_FILTER_SQL,
    "drilldown_rollup": bi.DRILLDOWN_ROLLUP_SQL,
    "year_comparison": bi.YEAR_COMPARISON_SQL,
    "year_comparison_quarterly": bi.YEAR_COMPARISON_QUARTERLY_SQL,
    "processed_year_partitions": elt.PROCESSED_YEAR_PARTITIONS_SQL,
    "raw_extract_load": elt.RAW_ORDERS_SQL,
    "incremental_extract_upsert": enrich.ENRICH_ORDERS_SQL,
}


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_dirty_data(spark, odd, odd_duck, name):
    only_spark, only_sql = differences(getattr(jobs, name)(spark, odd), odd_duck, CASES[name])
    assert not only_spark and not only_sql, (only_spark, only_sql)
