"""Analytics for a restaurant loyalty scheme: spend, favourite items, points and purchases before and after signup."""
