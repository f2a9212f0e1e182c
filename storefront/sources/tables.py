"""The source tables: names, keys and declared schemas.

The order is parent before child.  ``silver`` is the name of the cleaned
table built from each source; two sources are renamed on the way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

from .schema import schema_of


@dataclass(frozen=True)
class SourceTable:
    name: str
    silver: str
    key: str
    ddl: str

    @property
    def schema(self) -> StructType:
        return schema_of(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SOURCE_TABLES: tuple[SourceTable, ...] = (
    SourceTable("categories", "categories", "category_id",
                "category_id bigint, category_name string, parent_category_id bigint"),
    SourceTable("suppliers", "suppliers", "supplier_id",
                "supplier_id bigint, supplier_name string, country string, lead_time_days bigint"),
    SourceTable("products", "products", "product_id",
                "product_id bigint, product_name string, category_id bigint, brand string, "
                "unit_price decimal(10,2), cost decimal(10,2), supplier_id bigint"),
    SourceTable("inventory", "inventory", "inventory_id",
                "inventory_id bigint, product_id bigint, warehouse string, stock_qty bigint, "
                "restock_date date"),
    SourceTable("customers", "customers", "customer_id",
                "customer_id bigint, first_name string, last_name string, email string, "
                "signup_date date, country string, state string, city string, age bigint, "
                "gender string"),
    SourceTable("marketing_campaigns", "marketing_campaigns", "campaign_id",
                "campaign_id bigint, campaign_name string, channel string, start_date date, "
                "end_date date, budget decimal(12,2)"),
    SourceTable("coupons", "coupons", "coupon_id",
                "coupon_id bigint, code string, discount_type string, "
                "discount_value decimal(10,2), start_date date, end_date date"),
    SourceTable("shop_orders", "orders", "order_id",
                "order_id bigint, customer_id bigint, order_date timestamp_ntz, status string, "
                "total_amount decimal(12,2), payment_method string, coupon_id bigint, "
                "campaign_id bigint"),
    SourceTable("order_items", "order_items", "order_item_id",
                "order_item_id bigint, order_id bigint, product_id bigint, quantity bigint, "
                "unit_price decimal(10,2), discount decimal(10,2), tax decimal(10,2)"),
    SourceTable("payments", "payments", "payment_id",
                "payment_id bigint, order_id bigint, payment_date timestamp_ntz, "
                "amount decimal(12,2), payment_status string, method string, "
                "transaction_id string"),
    SourceTable("shipments", "shipments", "shipment_id",
                "shipment_id bigint, order_id bigint, shipped_date timestamp_ntz, "
                "delivery_date timestamp_ntz, shipping_status string, "
                "shipping_cost decimal(10,2), carrier string"),
    SourceTable("order_returns", "returns", "return_id",
                "return_id bigint, order_item_id bigint, return_date timestamp_ntz, "
                "reason string, refund_amount decimal(10,2)"),
    SourceTable("reviews", "reviews", "review_id",
                "review_id bigint, order_id bigint, product_id bigint, customer_id bigint, "
                "rating bigint, review_text string, review_date timestamp_ntz"),
    SourceTable("web_sessions", "web_sessions", "session_id",
                "session_id bigint, customer_id bigint, session_start timestamp_ntz, "
                "session_end timestamp_ntz, source string, medium string, campaign_id bigint, "
                "device string"),
)

# Sources that a shop may lack; every other one must be there.
OPTIONAL_SOURCES = frozenset({"inventory", "coupons"})

BY_SOURCE = {t.name: t for t in SOURCE_TABLES}
BY_SILVER = {t.silver: t for t in SOURCE_TABLES}

AUDIT_BRONZE = ("_loaded_at", "_ingestion_id", "_source_system")
AUDIT_SILVER = AUDIT_BRONZE + ("_processed_at", "_silver_run_id")
