"""Tables in which late data restates other rows: later months' balances, and carts that end up purchased.

Each batch is pre-aggregated, then merged with the stored rows of the affected customers or visits,
read as of the previous batch. The stored tables are the only state.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.domains.ledger.accounts import is_valid_transaction, monthly_flows
from tallymill.domains.web.funnels import aggregate_product_activity, with_product_names
from tallymill.functions.nulls import not_null
from tallymill.operators.balances import add_running_balance
from tallymill.operators.funnel import FUNNEL_COUNTS, compute_funnel_counts
from tallymill.sources.scratch import cached
from tallymill.sources.store import TableStore
from tallymill.streaming.runner import process_available_batches
from tallymill.streaming.upserts import UpsertTable

BALANCE_COLUMNS = "customer_id bigint, month_start date, txn_count bigint, net_amount bigint, closing_balance bigint"
CART_COLUMNS = "visit_id string, page_id bigint, views bigint, cart_adds bigint, conversions bigint"
FUNNEL_COLUMNS = "page_id bigint, product_name string, views bigint, cart_adds bigint, abandoned bigint, purchased bigint"


def upsert_balances(store: TableStore, name: str, transactions: DataFrame) -> DataFrame:
    """Merge a stream of transactions into the stored monthly balances and return the updated balances."""
    balances = UpsertTable(
        store, name, ["customer_id", "month_start"], StructType.fromDDL(BALANCE_COLUMNS)
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            monthly_flows(batch).select(
                "customer_id", "month_start", "txn_count", "net_amount"
            )
        ) as flows:
            existing_df = balances.read(
                before=batch_id, only=flows.select("customer_id")
            )
            balances.upsert(restate_monthly_balances(existing_df, flows), batch_id)

    process_available_batches(
        store,
        name,
        transactions,
        merge_batch,
        set_aside=transactions.filter(~is_valid_transaction()),
    )
    balances.compact_if_due()
    return balances.read()


def restate_monthly_balances(existing_df: DataFrame, flows: DataFrame) -> DataFrame:
    """Apply new flows to existing balances and return each customer's rows from the earliest changed month onward."""
    monthly_totals = (
        existing_df.drop("closing_balance")
        .unionByName(flows.withColumn("is_new", F.lit(True)), allowMissingColumns=True)
        .repartition("customer_id")
        .groupBy("customer_id", "month_start")
        .agg(*_sums("txn_count", "net_amount"), F.max("is_new").alias("is_new"))
    )
    is_restated = F.max("is_new").over(
        Window.partitionBy("customer_id").orderBy("month_start")
    )
    balances = add_running_balance(
        monthly_totals, "customer_id", "month_start", "net_amount", "closing_balance"
    )
    return balances.withColumn("is_new", is_restated).filter("is_new").drop("is_new")


def upsert_funnel(
    store: TableStore, name: str, events: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Merge a stream of click events into the stored product funnel and return the updated funnel.

    An auxiliary table holds each visit's cart. For each visit in a batch, its previous counts are retracted
    from the funnel and its updated counts are added, so a purchase reclassifies its cart adds as purchased.
    """
    carts = UpsertTable(
        store,
        f"{name}_carts",
        ["visit_id", "page_id"],
        StructType.fromDDL(CART_COLUMNS),
    )
    products = UpsertTable(store, name, ["page_id"], StructType.fromDDL(FUNNEL_COLUMNS))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with (
            cached(aggregate_product_activity(batch, lookups)) as new_df,
            cached(
                carts.read(before=batch_id, only=new_df.select("visit_id"))
            ) as existing_df,
        ):
            combined_df = existing_df.unionByName(new_df)
            per_cart = combined_df.filter(not_null("visit_id")).groupBy(
                "visit_id", "page_id"
            )
            carts.upsert(
                per_cart.agg(*_sums("views", "cart_adds", "conversions")), batch_id
            )

            negated_counts = {column: -F.col(column) for column in FUNNEL_COUNTS}
            retractions = compute_funnel_counts(
                existing_df, "visit_id", "page_id"
            ).withColumns(negated_counts)
            additions = compute_funnel_counts(combined_df, "visit_id", "page_id")
            prev_totals = products.read(before=batch_id).drop("product_name")
            totals = (
                prev_totals.unionByName(retractions)
                .unionByName(additions)
                .groupBy("page_id")
                .agg(*_sums(*FUNNEL_COUNTS))
            )
            products.upsert(with_product_names(totals, lookups), batch_id)

    process_available_batches(
        store, name, events.select("visit_id", "page_id", "event_type"), merge_batch
    )
    carts.compact_if_due()
    products.compact_if_due()
    return products.read()


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]
