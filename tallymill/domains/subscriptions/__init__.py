"""Subscription analytics: customer journeys, churn, upgrades, the subscriber base and billing."""
