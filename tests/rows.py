"""Small raw extract frames built by the tests."""

from __future__ import annotations

import datetime as dt

RAW_DDL = ("order_id bigint, order_date string, product_id bigint, product_category string, "
           "price double, discount_percent double, quantity_sold bigint, customer_region string, "
           "payment_method string, rating double, review_count bigint, discounted_price double, "
           "total_revenue double, _extracted_at timestamp_ntz, _source_file string, _line_no bigint")
COLUMNS = [c.split()[0] for c in RAW_DDL.split(", ")]

ARRIVAL = dt.datetime(2024, 1, 2, 3, 0, 0)


def order(**kw) -> dict:
    """A valid order line; keyword arguments override any column."""
    row = {
        "order_id": 1, "order_date": "2023-05-04", "product_id": 10,
        "product_category": "Books", "price": 20.0, "discount_percent": 0.0,
        "quantity_sold": 1, "customer_region": "Europe", "payment_method": "Wallet",
        "rating": 4.0, "review_count": 5, "discounted_price": 20.0, "total_revenue": 20.0,
        "_extracted_at": ARRIVAL, "_source_file": "orders_a.csv", "_line_no": 2,
    }
    row.update(kw)
    return row


def frame(spark, rows: list[dict], partitions: int | None = None):
    df = spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], RAW_DDL)
    return df.repartition(partitions) if partitions else df


def sample_extract() -> list[dict]:
    """Four good orders, one of them re-sent, and three that fail a check each; all made up."""
    def line(number, order_id, date, category, price, discount, quantity, revenue, **kw):
        return order(order_id=order_id, order_date=date, product_id=7000 + order_id, product_category=category,
                     price=price, discount_percent=discount, quantity_sold=quantity,
                     discounted_price=price * (100 - discount) / 100, total_revenue=revenue, _line_no=number, **kw)

    return [
        line(2, 11, "2023-02-04", "Garden", 40.5, 20.0, 2, 64.8, rating=4.6),
        line(3, 12, "2023-02-20", "Toys", 12.5, 0.0, 4, 50.0, rating=3.4),
        line(4, 12, "2023-02-20", "Toys", 12.5, 0.0, 9, 112.5, rating=3.4),
        line(5, 13, "2023-05-18", "Garden", 82.0, 50.0, 1, 41.0, rating=2.2, customer_region="Africa"),
        line(6, 14, "2024-01-07", "Music", 100.0, 10.0, 5, 450.0, rating=5.0),
        line(7, 15, "2024-01-09", "Music", -3.0, 0.0, 1, -3.0),
        line(8, 16, "2024-02-11", "Toys", 9.0, 0.0, 1, 9.0, rating=7.0),
        line(9, 17, "2024-03-02", "Toys", 9.0, 120.0, 1, 9.0),
    ]
