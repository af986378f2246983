"""Column expressions built on native Spark functions. None raises on malformed strings or division by zero."""
