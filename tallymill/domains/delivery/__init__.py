"""Pizza delivery analytics: cleaning, order and runner metrics, ingredients, pricing and the menu.

A *line* is one ordered pizza, so identical lines are separate pizzas, not duplicates. A *run* is an order assigned
to a runner. A run counts as delivered if it has no cancellation, and an order does if any of its runs is delivered.
"""
