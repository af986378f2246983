"""Operators for exploding and combining array columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_lists(
    df: DataFrame, arrays: Mapping[str, Column], position_col: str
) -> DataFrame:
    """Explode string arrays into one row per 1-based position, with at least one row per input row.

    The arrays are zipped rather than cross joined. Shorter arrays are padded with empty strings.
    """
    exploded_df = df.withColumns(dict(arrays)).select(
        *df.columns,
        F.posexplode_outer(F.arrays_zip(*arrays)).alias("_index", "_tokens"),
    )
    return exploded_df.select(
        *df.columns,
        F.coalesce(F.col("_index") + 1, F.lit(1)).alias(position_col),
        *[F.coalesce(F.col("_tokens")[name], F.lit("")).alias(name) for name in arrays],
    )


def apply_modifiers(
    df: DataFrame, base: Column, extras: Column, exclusions: Column, part_col: str
) -> DataFrame:
    """Explode each row's bill of materials into one row per part in its base or extras, with its ``portions``.

    The base and the extras each contribute one portion. An excluded part has zero, even if it is also an extra.
    """
    arrays = {"_base": base, "_extras": extras, "_exclusions": exclusions}
    in_base, in_extras, is_excluded = [
        F.array_contains(name, F.col(part_col)) for name in arrays
    ]
    return (
        df.withColumns(arrays)
        .withColumn(part_col, F.explode(F.array_union("_base", "_extras")))
        .withColumn(
            "portions",
            F.when(is_excluded, 0).otherwise(
                in_base.cast("int") + in_extras.cast("int")
            ),
        )
        .drop(*arrays)
    )
