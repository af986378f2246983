"""Business analytics on PySpark: reusable operators and ready-made jobs for eight business domains."""

__version__ = "0.3.0"
