"""Study definitions for each domain. Shared intermediate tables are materialized once, in the clean stage."""

from tallymill.domains.delivery import (
    cleaning,
    ingredients,
    menu,
    orders,
    pricing,
    runners,
)
from tallymill.domains.delivery import jobs as delivery_jobs
from tallymill.domains.interests import audiences, migration, quality, rankings
from tallymill.domains.interests import jobs as interest_jobs
from tallymill.domains.ledger import accounts, nodes, storage
from tallymill.domains.ledger import jobs as ledger_jobs
from tallymill.domains.loyalty import membership, purchases
from tallymill.domains.loyalty.jobs import BONUS_ITEM, PROMO_CUTOFF
from tallymill.domains.retail import combinations, products, receipts
from tallymill.domains.subscriptions import billing, changes, journeys
from tallymill.domains.subscriptions.jobs import REPORT_YEAR, SNAPSHOT_DAY
from tallymill.domains.web import (
    attribution,
    funnels,
    identities,
    purchase_model,
    traffic,
    visits,
)
from tallymill.domains.web.jobs import MODEL_SPLIT_DATE
from tallymill.domains.weekly import cleaning as weekly_cleaning
from tallymill.domains.weekly import exploration, impact
from tallymill.domains.weekly.jobs import CHANGE_DATE, LONG_WIDTH, SHORT_WIDTH
from tallymill.operators.colocation import hot_key_hashes
from tallymill.plans.study import BucketedStep, Step, Study


def loyalty() -> Study:
    sales = "loyalty_sales"
    members = "loyalty_members"
    promotion = {"bonus_item": BONUS_ITEM, "cutoff": PROMO_CUTOFF}
    return Study(
        clean=[
            Step(sales, purchases.menu_sales, "customer_orders", "lookups"),
            Step(members, membership.members, "registrations"),
        ],
        answer=[
            Step(
                "loyalty_customer_report",
                purchases.customer_report,
                sales,
                members,
                bonus_item=BONUS_ITEM,
            ),
            Step("loyalty_first_items", purchases.first_items, sales),
            Step("loyalty_favourite_items", purchases.favourite_items, sales),
            Step(
                "loyalty_items_around_join", purchases.items_around_join, sales, members
            ),
            Step(
                "loyalty_promo_points",
                purchases.promo_points,
                sales,
                members,
                **promotion,
            ),
            Step(
                "loyalty_member_ranking",
                purchases.member_ranking,
                sales,
                members,
                "lookups",
            ),
            Step("loyalty_weekly_signups", membership.weekly_signups, members),
        ],
    )


def delivery() -> Study:
    lines = "delivery_clean_orders"
    runs = "delivery_clean_runs"
    rated_runs = "delivery_rated_runs"
    names = "delivery_standard_names"
    recipes = "delivery_standard_recipes"
    hot_keys = "delivery_hot_orders"
    bucketed = ("delivery_lines_by_order", "delivery_runs_by_order")
    featured = delivery_jobs.FEATURED_PIZZAS
    return Study(
        clean=[
            Step(lines, cleaning.numbered_lines, "customer_orders"),
            Step(runs, cleaning.clean_runs, "runner_orders"),
            Step("delivery_unreadable_runs", cleaning.unreadable_runs, "runner_orders"),
            Step(rated_runs, cleaning.rated_runs, "runner_orders"),
            Step(names, menu.pizza_names, "lookups"),
            Step(recipes, menu.pizza_recipes, "lookups"),
            Step("delivery_recipe_rows", menu.recipe_rows, "lookups"),
            Step(
                hot_keys,
                hot_key_hashes,
                "customer_orders",
                "runner_orders",
                key="order_id",
            ),
        ],
        arrange=[
            BucketedStep(target, source, hot_keys, "order_id")
            for target, source in zip(bucketed, (lines, runs))
        ],
        answer=[
            Step("delivery_modifier_rows", cleaning.modifier_rows, lines),
            Step("delivery_order_overview", orders.order_overview, lines, runs),
            Step("delivery_items_by_type", orders.items_by_type, *bucketed, "lookups"),
            Step(
                "delivery_customer_mix",
                orders.customer_mix,
                *bucketed,
                "lookups",
                featured=featured,
            ),
            Step("delivery_customer_distance", orders.customer_distance, *bucketed),
            Step("delivery_volume_by_time", orders.volume_by_time, lines),
            Step("delivery_runner_scorecard", runners.runner_scorecard, *bucketed),
            Step("delivery_run_speed", runners.run_speed, runs),
            Step("delivery_prep_by_size", runners.prep_by_size, *bucketed),
            Step("delivery_prep_time_model", runners.prep_time_model, *bucketed),
            Step("delivery_ratings", runners.ratings, rated_runs),
            Step("delivery_order_report", runners.order_report, lines, rated_runs),
            Step(
                "delivery_standard_ingredients",
                menu.standard_ingredients,
                names,
                recipes,
                "lookups",
            ),
            Step("delivery_top_modifiers", ingredients.top_modifiers, lines, "lookups"),
            Step("delivery_item_labels", ingredients.item_labels, lines, "lookups"),
            Step(
                "delivery_ingredient_labels",
                ingredients.ingredient_labels,
                lines,
                "lookups",
            ),
            Step(
                "delivery_ingredient_usage",
                ingredients.ingredient_usage,
                *bucketed,
                "lookups",
            ),
            Step(
                "delivery_line_ingredient_set",
                ingredients.line_ingredient_set,
                lines,
                "lookups",
            ),
            Step(
                "delivery_profit_report", pricing.profit_report, lines, runs, "lookups"
            ),
        ],
    )


def subscriptions() -> Study:
    plan_changes = "subs_plan_changes"
    year = REPORT_YEAR
    return Study(
        clean=[Step(plan_changes, changes.plan_changes, "subscriptions")],
        answer=[
            Step("subs_journey", journeys.journey, plan_changes),
            Step("subs_churn_report", journeys.churn_report, plan_changes, year=year),
            Step(
                "subs_monthly_starts", journeys.monthly_starts, plan_changes, year=year
            ),
            Step("subs_post_trial_mix", journeys.post_trial_mix, plan_changes),
            Step(
                "subs_plan_snapshot",
                journeys.plan_snapshot,
                plan_changes,
                day=SNAPSHOT_DAY,
            ),
            Step(
                "subs_days_to_annual_buckets",
                journeys.days_to_annual_buckets,
                plan_changes,
            ),
            Step("subs_plan_switches", journeys.plan_switches, plan_changes, year=year),
            Step(
                "subs_monthly_plan_base",
                journeys.monthly_plan_base,
                plan_changes,
                year=year,
            ),
            Step(
                "subs_cohort_retention",
                journeys.cohort_retention,
                plan_changes,
                year=year,
            ),
            Step(
                f"subs_billing_periods_{year}",
                billing.billing_periods,
                plan_changes,
                year=year,
            ),
            Step(
                f"subs_payment_schedule_{year}",
                billing.payment_schedule,
                plan_changes,
                year=year,
            ),
        ],
    )


def ledger() -> Study:
    flows = "ledger_monthly_flows"
    allocations = "customer_nodes"
    period = {
        "first_month": ledger_jobs.FIRST_MONTH,
        "last_month": ledger_jobs.LAST_MONTH,
    }
    return Study(
        clean=[Step(flows, accounts.monthly_flows, "customer_transactions")],
        answer=[
            Step("ledger_node_report", nodes.node_report, allocations, "lookups"),
            Step(
                "ledger_reallocation_quantiles",
                nodes.reallocation_quantiles,
                allocations,
                "lookups",
            ),
            Step(
                "ledger_duration_percent_rank",
                nodes.duration_percent_rank,
                allocations,
                "lookups",
            ),
            Step("ledger_node_stays", nodes.node_stays, allocations, "lookups"),
            Step(
                "ledger_out_of_range_dates",
                nodes.out_of_range_dates,
                allocations,
                year=ledger_jobs.REPORT_YEAR,
            ),
            Step("ledger_type_totals", accounts.type_totals, "customer_transactions"),
            Step("ledger_active_customers", accounts.active_customers, flows),
            Step("ledger_closing_balance", accounts.closing_balance, flows),
            Step("ledger_balance_growth", accounts.balance_growth, flows),
            Step(
                "ledger_storage_by_node",
                storage.storage_by_node,
                flows,
                allocations,
                **period,
            ),
            Step(
                "ledger_storage_by_policy",
                storage.storage_by_policy,
                "customer_transactions",
                **period,
            ),
            Step(
                "ledger_storage_forecast", storage.storage_forecast, flows, allocations
            ),
        ],
    )


def weekly() -> Study:
    sales = "weekly_clean"
    by_dimension = "weekly_impact_by_dimension"
    widths = (SHORT_WIDTH, LONG_WIDTH)
    return Study(
        clean=[Step(sales, weekly_cleaning.clean, "weekly_sales")],
        answer=[
            Step("weekly_date_check", weekly_cleaning.date_check, sales),
            Step("weekly_calendar_audit", exploration.calendar_audit, sales),
            Step("weekly_region_month_sales", exploration.region_month_sales, sales),
            Step("weekly_platform_share", exploration.platform_share, sales),
            Step("weekly_demographic_share", exploration.demographic_share, sales),
            Step("weekly_retail_contribution", exploration.retail_contribution, sales),
            Step("weekly_transaction_size", exploration.transaction_size, sales),
            Step(
                "weekly_impact_report",
                impact.impact_report,
                sales,
                baseline=CHANGE_DATE,
                widths=widths,
            ),
            Step(
                by_dimension,
                impact.impact_by_dimension,
                sales,
                baseline=CHANGE_DATE,
                width=LONG_WIDTH,
            ),
        ],
        follow_up=[Step("weekly_worst_impact", impact.worst_impact, by_dimension)],
    )


def web() -> Study:
    events = "web_events"
    counts = "web_visit_counts"
    sketches = "web_reach_sketches"
    funnel = "web_product_funnel"
    labelled = "web_labelled_visits"
    model = "web_purchase_model"
    scores = "web_purchase_scores"
    return Study(
        clean=[
            Step(counts, visits.visit_counts, events),
            Step(sketches, traffic.reach_sketches, events),
        ],
        answer=[
            Step(
                "web_site_overview",
                traffic.site_overview,
                events,
                "registrations",
                "lookups",
            ),
            Step("web_monthly_traffic", traffic.monthly_traffic, events),
            Step("web_top_pages", traffic.top_pages, events, "lookups"),
            Step("web_monthly_reach_approx", traffic.monthly_reach, sketches),
            Step(funnel, funnels.product_funnel, events, "lookups"),
            Step(
                "web_visit_summary",
                visits.visit_summary,
                events,
                "registrations",
                "lookups",
            ),
            Step("web_campaign_uplift", visits.campaign_uplift, counts, "lookups"),
            Step(
                "web_customer_uplift",
                visits.customer_uplift,
                events,
                "registrations",
                "lookups",
            ),
            Step(
                "web_campaign_attribution",
                attribution.campaign_attribution,
                events,
                "registrations",
                "lookups",
            ),
            Step(
                "web_identity_resolution",
                identities.identity_resolution,
                events,
                "registrations",
            ),
            Step(
                labelled,
                purchase_model.labelled_visits,
                counts,
                split_date=MODEL_SPLIT_DATE,
            ),
        ],
        follow_up=[
            Step("web_category_funnel", funnels.category_funnel, funnel, "lookups"),
            Step("web_funnel_leaders", funnels.funnel_leaders, funnel),
            Step("web_conversion_rates", funnels.conversion_rates, funnel),
            Step("web_funnel_fallout", funnels.funnel_fallout, events, "lookups"),
            Step(model, purchase_model.train, labelled),
        ],
        score=[Step(scores, purchase_model.score, labelled, model)],
        evaluate=[
            Step("web_purchase_model_evaluation", purchase_model.evaluation, scores)
        ],
    )


def retail() -> Study:
    lines = "retail_sales"
    sales = "retail_product_sales"
    catalogue = "retail_product_details"
    return Study(
        clean=[
            Step(catalogue, products.product_details, "lookups"),
            Step(sales, products.product_sales, lines),
        ],
        answer=[
            Step("retail_sales_report", products.sales_report, sales, catalogue),
            Step("retail_best_sellers", products.best_sellers, sales, catalogue),
            Step(
                "retail_hierarchy_rollup", products.hierarchy_rollup, sales, "lookups"
            ),
            Step("retail_transaction_stats", receipts.transaction_stats, lines),
            Step("retail_revenue_quartiles", receipts.revenue_quartiles, lines),
            Step(
                "retail_revenue_quantiles_approx",
                receipts.revenue_quantiles_approx,
                lines,
            ),
            Step("retail_penetration", combinations.penetration, lines, catalogue),
            Step("retail_top_triples", combinations.top_triples, lines, catalogue),
            Step("retail_frequent_itemsets", combinations.frequent_itemsets, lines),
            Step("retail_association_rules", combinations.association_rules, lines),
        ],
    )


def interests() -> Study:
    metrics = "interest_dated_metrics"
    interest_map = "interest_map"
    period = {
        "first_month": interest_jobs.FIRST_MONTH,
        "last_month": interest_jobs.LAST_MONTH,
    }
    return Study(
        clean=[Step(metrics, migration.with_months, "interest_metrics")],
        answer=[
            Step(migration.RECORDS_TABLE, migration.monthly_records, metrics),
            Step(migration.NEW_TABLE, migration.identified, metrics),
            Step("interest_orphan_keys", quality.orphan_keys, metrics, interest_map),
            Step("interest_coverage", quality.coverage, metrics, interest_map),
            Step("interest_detail", quality.detail, metrics, interest_map),
            Step("interest_coverage_curve", quality.coverage_curve, metrics),
            Step("interest_removal_impact", quality.removal_impact, metrics),
            Step(
                "interest_composition_extremes", rankings.composition_extremes, metrics
            ),
            Step(
                "interest_best_average_rank",
                rankings.best_average_rank,
                metrics,
                interest_map,
            ),
            Step(
                "interest_most_volatile", rankings.most_volatile, metrics, interest_map
            ),
            Step(
                "interest_monthly_top_ten",
                rankings.monthly_top_ten,
                metrics,
                interest_map,
            ),
            Step(
                "interest_rolling_leader",
                rankings.rolling_leader,
                metrics,
                interest_map,
                **period,
            ),
            Step(
                "interest_panel_build",
                audiences.panel_build,
                "web_events",
                "registrations",
                "lookups",
            ),
        ],
    )


STUDIES = {
    "loyalty": loyalty,
    "delivery": delivery,
    "subscriptions": subscriptions,
    "ledger": ledger,
    "weekly": weekly,
    "web": web,
    "retail": retail,
    "interests": interests,
}
