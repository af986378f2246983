"""Migration, coverage analysis and rankings for a monthly panel of audience interests."""
