"""CSV feed parsing and CSV export round trips."""

from __future__ import annotations

import datetime as dt
import gzip
import math

from pyspark.sql import functions as F

from orderlens.session import fresh_path
from orderlens.sources import csv_io

HEADER = ("order_id,order_date,product_id,product_category,price,discount_percent,quantity_sold,"
          "customer_region,payment_method,rating,review_count,discounted_price,total_revenue")
SHUFFLED = ("price,order_id,customer_region,order_date,product_id,product_category,discount_percent,"
            "quantity_sold,payment_method,rating,review_count,discounted_price,total_revenue,coupon_code")


def lines(spark, files):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_csv_export_reads_back_exactly(spark):
    rows = [
        (1, "plain", 12345678.9, True, dt.date(2024, 2, 29), dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
        (2, 'a "quoted", comma', 1e-5, False, None, None),
        (3, "", 0.1 + 0.2, None, dt.date(2022, 1, 1), dt.datetime(2022, 1, 1)),
        (4, None, -0.0, True, None, None),
        (5, "line\nbreak", 1.5e21, False, None, None),
    ]
    df = spark.createDataFrame(rows, "id bigint, text string, x double, flag boolean, d date, "
                                     "ts timestamp_ntz")
    path = fresh_path(spark, "csv-test")
    assert csv_io.export_and_verify(df, path) == 5
    back = {r.id: r for r in csv_io.read_csv(spark, path, df.schema).collect()}
    assert back[2].text == 'a "quoted", comma'
    assert back[3].text == "" and back[4].text is None
    assert back[3].x == 0.1 + 0.2 and back[1].x == 12345678.9
    assert back[1].ts == dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    raw = " ".join(r.value for r in spark.read.text(path).collect())
    assert "E7" not in raw and "12345678.9" in raw
    assert not math.isnan(back[1].x)


def test_exports_have_one_header_and_no_exponents_at_any_size(spark):
    values = [1.5e21, 1e-20, -2.5e-7, 1.7976931348623157e308, 5e-324, 12345678.9, 1e7, -3.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, x double").repartition(4)
    path = fresh_path(spark, "csv-test")
    assert csv_io.export_and_verify(df, path) == len(values)
    written = [r.value for r in spark.read.text(path).collect()]
    assert sum(t == "id,x" for t in written) == 1 and len(written) == len(values) + 1
    assert not any("E" in t for t in written)


def test_export_files_stay_short_and_read_back_as_one_text(spark, tmp_path):
    df = spark.range(0, 1000, 1, 2).select("id", F.concat(F.lit("line\n"), F.col("id")).alias("text"))
    path = fresh_path(spark, "csv-test")
    csv_io.write_csv(df, path, rows_per_file=100)
    assert csv_io.verify_export(df, path) == 1000
    files = (spark.read.format("binaryFile").load(path).orderBy("path").collect())
    assert len(files) == 11 and all(f.path.endswith(".csv.gz") for f in files)
    text = gzip.decompress(b"".join(f.content for f in files)).decode()
    assert text.startswith('id,text\n0,"line\n0"\n') and text.count("\n") == 2001


def test_csv_export_is_packed_about_as_tightly_as_gzip_can(spark):
    # Made-up order lines.
    pick = F.xxhash64("id")
    df = spark.range(0, 20_000, 1, 1).select(
        "id", F.date_add(F.lit("2024-01-01"), (F.col("id") / 100).cast("int")).alias("day"),
        F.element_at(F.array(*[F.lit(c) for c in ("Books", "Home & Garden", "Toys")]), (F.pmod(pick, F.lit(3)) + 1).cast("int"))
        .alias("category"),
        (F.pmod(pick, F.lit(900)) / 4).alias("price"), (F.pmod(pick, F.lit(900)) / 2).alias("revenue"), (pick > 0).alias("discounted"))
    path = fresh_path(spark, "csv_packed")
    csv_io.write_csv(df, path)
    files = [r.content for r in spark.read.format("binaryFile").load(path).collect()]
    tightest = sum(len(gzip.compress(gzip.decompress(f), 9)) for f in files)
    assert sum(map(len, files)) < 1.1 * tightest


def test_csv_export_moves_the_point_only_where_a_number_has_an_exponent(spark):
    df = spark.createDataFrame([(1.5, 2.5e8, None), (1e-4, None, 7.0), (None, None, None), (0.25, 12.0, float("nan"))],
                               "a double, b double, c double")
    assert [tuple(r) for r in csv_io.as_text(df).collect()] == [
        ("1.5", "250000000.0", None), ("0.0001", None, "7.0"), (None, None, None), ("0.25", "12.0", "NaN")]
