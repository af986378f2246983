"""Clickstream job entry points. Each reads raw tables from a source directory and returns a DataFrame."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.domains.web import attribution, funnels, identities, traffic, visits
from tallymill.domains.web.purchase_model import (
    evaluation,
    labelled_visits,
    score,
    train,
)
from tallymill.sources.reading import read_source
from tallymill.sources.store import TableStore

logger = logging.getLogger(__name__)

MODEL_SPLIT_DATE = date(2020, 5, 1)


def product_funnel(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product's counts of views, cart adds, and abandoned and purchased cart adds."""
    return TableStore(spark, output_dir).replace(
        "web_product_funnel", _load_product_funnel(spark, source_dir)
    )


def category_funnel(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the funnel counts for each product category."""
    categories = funnels.category_funnel(
        _load_product_funnel(spark, source_dir), _load_lookups(spark, source_dir)
    )
    return TableStore(spark, output_dir).replace("web_category_funnel", categories)


def visit_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per visit, with its customer, event counts, campaign and cart."""
    registrations = read_source(spark, source_dir, "registrations")
    summary = visits.visit_summary(
        _load_events(spark, source_dir), registrations, _load_lookups(spark, source_dir)
    )
    return TableStore(spark, output_dir).replace("web_visit_summary", summary)


def purchase_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    split_date: date = MODEL_SPLIT_DATE,
) -> DataFrame:
    """Train a purchase model on visits before ``split_date``, and write the model, visit scores and test loss."""
    store = TableStore(spark, output_dir)
    counts = visits.visit_counts(_load_events(spark, source_dir))
    labelled = store.replace("web_labelled_visits", labelled_visits(counts, split_date))
    model = store.replace("web_purchase_model", train(labelled))
    scores = store.replace("web_purchase_scores", score(labelled, model))
    metrics = store.replace("web_purchase_model_evaluation", evaluation(scores)).first()
    logger.info(
        "Test log loss %s, against %s for the constant rate",
        metrics.model_log_loss,
        metrics.constant_log_loss,
    )
    return scores


def site_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return site-wide metrics: users, cookies per user, visits, purchase rate and checkout abandonment."""
    registrations = read_source(spark, source_dir, "registrations")
    return traffic.site_overview(
        _load_events(spark, source_dir), registrations, _load_lookups(spark, source_dir)
    )


def monthly_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct visits and events of each type per month."""
    return traffic.monthly_traffic(_load_events(spark, source_dir))


def top_pages(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` pages by total events and by page views."""
    return traffic.top_pages(
        _load_events(spark, source_dir), _load_lookups(spark, source_dir), k
    )


def monthly_reach_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate distinct visit and cookie counts per page and month, with totals."""
    return traffic.monthly_reach(
        traffic.reach_sketches(_load_events(spark, source_dir))
    )


def funnel_leaders(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` products by each funnel count, by conversion rate and by fewest views."""
    return funnels.funnel_leaders(_load_product_funnel(spark, source_dir), k)


def conversion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the view-to-cart and cart-to-purchase rates, averaged across products."""
    return funnels.conversion_rates(_load_product_funnel(spark, source_dir))


def campaign_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare visit-level purchase rates per campaign by ad exposure: clicked, impression only or none."""
    return visits.campaign_uplift(
        visits.visit_counts(_load_events(spark, source_dir)),
        _load_lookups(spark, source_dir),
    )


def customer_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare customer-level purchase rates per campaign by ad exposure: clicked, impression only or none."""
    registrations = read_source(spark, source_dir, "registrations")
    return visits.customer_uplift(
        _load_events(spark, source_dir), registrations, _load_lookups(spark, source_dir)
    )


def funnel_fallout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute drop-off between the visit, product view, cart add, checkout and purchase stages."""
    return funnels.funnel_fallout(
        _load_events(spark, source_dir), _load_lookups(spark, source_dir)
    )


def campaign_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each campaign's sales under first-click, last-click and linear attribution."""
    registrations = read_source(spark, source_dir, "registrations")
    return attribution.campaign_attribution(
        _load_events(spark, source_dir), registrations, _load_lookups(spark, source_dir)
    )


def identity_resolution(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each cookie's resolved identity, linking cookies and customers through registrations and shared visits."""
    registrations = read_source(spark, source_dir, "registrations")
    resolved = identities.identity_resolution(
        _load_events(spark, source_dir), registrations
    )
    return TableStore(spark, output_dir).replace("web_identity_resolution", resolved)


def _load_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "web_events")


def _load_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "lookups")


def _load_product_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnels.product_funnel(
        _load_events(spark, source_dir), _load_lookups(spark, source_dir)
    )
