"""Reusable, domain-agnostic DataFrame-to-DataFrame operators."""
