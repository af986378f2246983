"""Read raw tables with their declared schemas and store derived tables."""
