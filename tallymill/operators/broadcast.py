"""Size-based broadcast join hints."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.sources.location import Location

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
MAX_BROADCAST_FILES = 256


def is_small(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are small enough to broadcast.

    Assumes ``df`` is not much larger than its input files, which holds after filters, aggregations and
    joins on a key. Returns False if there are no input files, since the size is then unknown.
    """
    files = df.inputFiles()
    if not files or len(files) > MAX_BROADCAST_FILES:
        return False
    return (
        sum(Location(df.sparkSession, unquote(file)).size_in_bytes() for file in files)
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``is_small(df)``. Otherwise Spark uses a shuffle join."""
    return F.broadcast(df) if is_small(df) else df
