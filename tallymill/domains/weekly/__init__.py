"""Weekly supermarket sales: data cleaning, exploratory analysis and impact analysis of a business change."""
