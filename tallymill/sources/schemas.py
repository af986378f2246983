"""Declared schemas of the raw tables.

Only ``lookups`` and ``interest_map`` have a primary key (``id``). All other tables may contain
nulls in any column, duplicate rows and orphaned foreign keys.
"""

SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    "lookups": {
        "id": "bigint",
        "kind": "string",
        "code": "string",
        "title": "string",
        "parent_id": "bigint",
        "price": "decimal(9,2)",
        "toppings": "string",
        "product_id": "bigint",
        "product_category": "string",
        "start_date": "timestamp_ntz",
        "end_date": "timestamp_ntz",
    },
    "registrations": {
        "customer_id": "bigint",
        "cookie_id": "string",
        "join_date": "date",
    },
    "customer_orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "pizza_id": "bigint",
        "exclusions": "string",
        "extras": "string",
        "order_time": "timestamp_ntz",
    },
    "runner_orders": {
        "order_id": "bigint",
        "runner_id": "bigint",
        "pickup_time": "string",
        "distance": "string",
        "duration": "string",
        "cancellation": "string",
        "rating": "int",
    },
    "subscriptions": {"customer_id": "bigint", "plan_id": "int", "start_date": "date"},
    "customer_nodes": {
        "customer_id": "bigint",
        "region_id": "bigint",
        "node_id": "bigint",
        "start_date": "date",
        "end_date": "date",
    },
    "customer_transactions": {
        "customer_id": "bigint",
        "txn_date": "date",
        "txn_type": "string",
        "txn_amount": "bigint",
    },
    "weekly_sales": {
        "week_date": "string",
        "region": "string",
        "platform": "string",
        "segment": "string",
        "customer_type": "string",
        "transactions": "bigint",
        "sales": "bigint",
    },
    "web_events": {
        "visit_id": "string",
        "cookie_id": "string",
        "page_id": "bigint",
        "event_type": "int",
        "sequence_number": "int",
        "event_time": "timestamp_ntz",
    },
    "retail_sales": {
        "txn_id": "string",
        "prod_id": "string",
        "qty": "int",
        "price": "decimal(9,2)",
        "discount": "int",
        "is_member": "boolean",
    },
    "interest_map": {
        "id": "bigint",
        "interest_name": "string",
        "interest_summary": "string",
        "created_at": "timestamp_ntz",
        "last_modified": "timestamp_ntz",
    },
    "interest_metrics": {
        "_month": "string",
        "_year": "string",
        "month_year": "string",
        "interest_id": "bigint",
        "composition": "decimal(9,2)",
        "index_value": "decimal(9,2)",
        "ranking": "int",
        "percentile_ranking": "decimal(9,2)",
    },
}


def declared_schema(table: str) -> str:
    """Return the table's schema as a Spark DDL string."""
    return ", ".join(
        f"`{column}` {dtype}" for column, dtype in SOURCE_COLUMNS[table].items()
    )
