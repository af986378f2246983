"""Entry point for running a study end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.studies import STUDIES
from tallymill.plans.study import run
from tallymill.sources.store import TableStore


def run_study(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    domain: str = "weekly",
) -> DataFrame:
    """Load and clean one domain's tables and write all its results, resuming any interrupted run.

    Returns one row per table, with its stage, whether it was built or reused, and its row count.
    """
    if domain not in STUDIES:
        raise ValueError(
            f"Unknown domain {domain!r}; choose one of {', '.join(STUDIES)}."
        )
    summary_df = run(STUDIES[domain](), source_dir, TableStore(spark, output_dir))
    return summary_df.select(F.lit(domain).alias("domain"), "*")
