"""The stored sales view serves reports only while it is current."""

from __future__ import annotations

from quaystone import schemas
from quaystone.plans import recorded_view


def test_view_is_used_while_its_files_are_unchanged(spark, scratch_dir):
    # Sales, products and stores made up for the test.
    def land(sales):
        spark.createDataFrame(sales, schemas.SALE_RECORD).write.mode("append").parquet(f"{scratch_dir}/sales")

    def load(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{scratch_dir}/{name}")

    def read():
        return (spark.read.schema(schemas.SALE_RECORD).parquet(f"{scratch_dir}/sales"),
                spark.read.schema(schemas.PRODUCT).parquet(f"{scratch_dir}/products"),
                spark.read.schema(schemas.STORE).parquet(f"{scratch_dir}/stores"))

    def report():
        rows = recorded_view.category_revenue(spark, *read(), "recorded_test.view", scratch_dir).collect()
        return sorted((r.source, r.month, r.category, r.revenue_avg) for r in rows)

    sale = lambda n, month, price: (f"T{n}", "P1", f"2023-{month:02}-01 10:00:00", 2, price, "W1")
    load("products", [("P1", "Lamp", "Home", 5, "S1")], schemas.PRODUCT)
    load("stores", [("W1", "Town, AB", 100, "M")], schemas.STORE)
    land([sale(1, 1, 10)])
    assert report() == [("sales", 1, "Home", 20.0)]
    recorded_view.refresh_recorded_view(spark, *read(), "recorded_test.view", scratch_dir)
    assert report() == [("view", 1, "Home", 20.0)]
    land([sale(2, 2, 30)])
    assert report() == [("sales", 1, "Home", 20.0), ("sales", 2, "Home", 60.0)]
    recorded_view.refresh_recorded_view(spark, *read(), "recorded_test.view", scratch_dir)
    assert report() == [("view", 1, "Home", 20.0), ("view", 2, "Home", 60.0)]
    load("products", [("P1", "Lamp", "Toys", 5, "S1")], schemas.PRODUCT)
    assert report() == [("sales", 1, "Toys", 20.0), ("sales", 2, "Toys", 60.0)]
