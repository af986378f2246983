"""Analytics for a digital bank that offers cloud storage: node allocations, balances and storage demand."""
