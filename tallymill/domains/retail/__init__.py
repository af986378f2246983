"""Sales analytics for a clothing retailer: product hierarchy, financial reports and market basket analysis.

Revenue is quantity times the line item's price, before discount. Returns are included as negative quantities.
"""
