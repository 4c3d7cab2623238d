"""End-to-end retail flow: records -> envelopes -> landed facts -> view ->
reports, each stage a Spark job writing under one root folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quaystone import schemas
from quaystone.operators.joins import star_join
from quaystone.plans.retail_reports import (avg_revenue_by_category_of, monthly_quantity_change_of,
                                            monthly_quantity_of)
from quaystone.plans.retail_streams import SALES_TOPIC, land_retail, retail_envelope_publish
from quaystone.plans.sales import report_fact
from quaystone.session import ensure_utc, fresh_dir
from quaystone.sinks.tables import replace_table
from quaystone.sinks.topics import topic_path
from quaystone.sources.files import read_table, table_path


def retail_end_to_end(spark: SparkSession, tables_dir: str, output_root: str | None = None,
                    delay: str = "1 day") -> dict[str, DataFrame]:
    """Publish sale records as envelopes, land them with the inventory
    records, materialize the joined view over the landed sales, and return
    the landed facts, the view and two reports over it."""
    ensure_utc(spark)
    root = output_root or fresh_dir(spark, "retail_end_to_end")
    retail_envelope_publish(spark, tables_dir, f"{root}/publish")
    landed = land_retail(spark, topic_path(f"{root}/publish/topics", SALES_TOPIC),
                         table_path(tables_dir, "stock_moves"), f"{root}/landed", delay)
    sales = spark.read.schema(schemas.SALE).parquet(landed["sales"])
    inventory = spark.read.schema(schemas.STOCK_MOVE).parquet(landed["inventory"])
    view_table = f"retail_core.sales_view_{uuid.uuid4().hex}"
    view = replace_table(spark, star_join(sales, read_table(spark, tables_dir, "product_dim"),
                                          read_table(spark, tables_dir, "store_dim")),
                         view_table, schemas.SALES_VIEW, root)
    fact = report_fact(view)
    return {"sales": sales, "inventory": inventory, "view": view,
            "monthly_quantity_change": monthly_quantity_change_of(monthly_quantity_of(fact)),
            "avg_revenue_by_category": avg_revenue_by_category_of(fact)}


def retail_end_to_end_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month quantity change per location, computed at the end of
    the whole flow (publish, land, materialize, report)."""
    return retail_end_to_end(spark, tables_dir)["monthly_quantity_change"]
