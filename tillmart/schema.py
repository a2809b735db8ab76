"""Column names and Spark types of the input tables and the clean table."""

from collections.abc import Mapping

MONEY_TYPE = "decimal(12,2)"

# Schema of a transaction line as exported by the tills, in CSV field order.
LINE_TYPES = {
    "transaction_id": "string",
    "order_id": "string",
    "order_date": "date",
    "order_time": "string",
    "order_year": "int",
    "order_status": "string",
    "customer_id": "string",
    "customer_name": "string",
    "customer_age": "int",
    "customer_gender": "string",
    "customer_segment": "string",
    "store_id": "string",
    "store_name": "string",
    "country": "string",
    "region": "string",
    "city": "string",
    "sales_channel": "string",
    "product_id": "string",
    "product_name": "string",
    "product_category": "string",
    "product_subcategory": "string",
    "quantity": "int",
    "unit_price": MONEY_TYPE,
    "discount_percentage": "double",
    "sales_amount": MONEY_TYPE,
    "cost_amount": MONEY_TYPE,
    "profit": MONEY_TYPE,
    "shipping_method": "string",
    "delivery_days": "int",
    "return_flag": "string",
    "return_reason": "string",
    "customer_rating": "double",
    "inventory_level": "int",
    "promotion_code": "string",
    "sales_representative": "string",
    "payment_method": "string",
}
LINE_COLUMNS = tuple(LINE_TYPES)

# A line is rejected if any of these columns is null.
REQUIRED_COLUMNS = (
    "transaction_id",
    "order_id",
    "order_date",
    "order_year",
    "product_id",
)

# Derived columns added during cleaning, in clean table column order.
FEATURE_TYPES = {
    "profit_margin_pct": "double",
    "unit_cost": "double",
    "discount_amount": "double",
    "has_discount": "int",
    "is_profitable": "int",
    "order_month": "int",
    "order_quarter": "int",
    "day_name": "string",
    "is_weekend": "int",
    "order_hour": "int",
    "day_part": "string",
    "age_group": "string",
    "customer_order_sequence": "bigint",
    "is_first_purchase": "int",
    "is_returned": "int",
    "delivery_speed_category": "string",
    "stock_status": "string",
    "is_rated": "int",
    "rating_class": "string",
}
CLEAN_TYPES = LINE_TYPES | FEATURE_TYPES
CLEAN_COLUMNS = tuple(CLEAN_TYPES)

TABLE_TYPES = {
    "transaction_lines": LINE_TYPES,
    "transaction_csv": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "transaction_feed": {
        "feed_id": "bigint",
        "sent_at": "timestamp",
        "change_kind": "string",
    }
    | LINE_TYPES,
    "dashboard_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "dataset": "string",
        "start_month": "string",
        "end_month": "string",
        "category": "string",
        "channel": "string",
    },
    "stored_exports": {
        "file_id": "bigint",
        "run_id": "bigint",
        "written_at": "timestamp",
        "file_name": "string",
        "file_text": "string",
    },
    "label_aliases": {
        "alias_id": "bigint",
        "column_name": "string",
        "raw_label": "string",
        "clean_label": "string",
    },
}

# The columns that jobs read from the promotion trial tables.
TRIAL_TYPES = {
    "promotion_offers": {
        "offer_id": "bigint",
        "customer_id": "string",
        "promotion_code": "string",
        "offered_on": "date",
        "valid_until": "date",
        "audience": "string",
        "is_held_out": "boolean",
    },
    "trial_sales": {
        "sale_id": "bigint",
        "order_no": "bigint",
        "order_date": "date",
        "customer_id": "string",
        "quantity": "int",
        "unit_price": MONEY_TYPE,
        "sales_amount": MONEY_TYPE,
        "profit": MONEY_TYPE,
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
