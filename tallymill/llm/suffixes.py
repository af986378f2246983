"""Derive a host's public suffix and registered domain from a rules table using built-in Spark expressions.

Rules use Public Suffix List syntax: ``co.uk``, ``*.ck`` for a single-label wildcard, and ``!www.ck`` for an exception.
"""

from itertools import product
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.rows import store
from tallymill.operators.skew import lookup_join

# Second-level labels that form public suffixes under many country-code TLDs, as in co.uk.
SECOND_LEVEL_NAMES = "ac co com edu go gov ltd ne net or org plc".split()

# Hosting providers that assign each tenant a subdomain.
HOSTING_SUFFIXES = "blogspot.com github.io gitlab.io herokuapp.com netlify.app vercel.app wordpress.com".split()

_IP_ADDRESS_PATTERN = r"^[0-9.]+\z|^\["


def default_rules(spark: SparkSession) -> DataFrame:
    """Approximate the full list with ``HOSTING_SUFFIXES``, plus ``SECOND_LEVEL_NAMES`` under every two-letter TLD."""
    country_suffixes = (
        f"{name}.{a}{b}"
        for name, a, b in product(SECOND_LEVEL_NAMES, ascii_lowercase, ascii_lowercase)
    )
    suffixes = F.split(F.lit(" ".join([*HOSTING_SUFFIXES, *country_suffixes])), " ")
    return spark.range(1, numPartitions=1).select(F.explode(suffixes).alias("rule"))


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read rules from a text file, taking the first word of each line and skipping blanks and ``//`` comments."""
    rules = spark.read.text(path).select(
        F.regexp_extract("value", r"^\s*(\S*)", 1).alias("rule")
    )
    return rules.filter((F.col("rule") != "") & ~F.col("rule").startswith("//"))


def add_registered_domains(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``suffix`` and ``domain`` to a DataFrame with one row per lowercase ``host``.

    Exception rules take precedence, then the longest match. If no rule matches, the suffix is the last label. The
    domain is the suffix plus the preceding label, if there is one. User info, ports and a trailing dot are ignored.
    For an IP address, the domain is the address itself and the suffix is empty.
    """
    rule = F.lower("rule")
    # Label count of the public suffix minus that of the name in its rule.
    label_delta = (
        F.when(rule.startswith("!"), -1).when(rule.startswith("*."), 1).otherwise(0)
    )
    grouped_rules = rules.groupBy(
        F.regexp_replace(rule, r"^(!|\*\.)", "").alias("ending")
    )
    suffix_lookup = store(
        grouped_rules.agg(
            F.when(F.min(label_delta) < 0, -1)
            .otherwise(F.max(label_delta))
            .alias("longer")
        )
    )
    max_labels = suffix_lookup.agg(F.max(_label_count(F.col("ending")))).first()[0] or 1

    hostname = F.regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?\z", "")
    n_labels = F.col("labels")
    candidates = hosts.withColumn(
        "labels",
        F.explode(
            F.sequence(F.lit(1), F.least(_label_count(hostname), F.lit(max_labels)))
        ),
    )
    joined = lookup_join(
        candidates.withColumn("ending", _last_labels(hostname, n_labels)),
        suffix_lookup,
        ["ending"],
        "left",
    )
    match_length = n_labels + F.col("longer")
    suffix_length = F.coalesce(
        F.max(F.when(F.col("longer") < 0, match_length)), F.max(match_length), F.lit(1)
    )
    is_ip_address = hostname.rlike(_IP_ADDRESS_PATTERN)
    return joined.groupBy(*hosts.columns).agg(
        F.when(is_ip_address, "")
        .otherwise(_last_labels(hostname, suffix_length))
        .alias("suffix"),
        F.when(is_ip_address, hostname)
        .otherwise(_last_labels(hostname, suffix_length + 1))
        .alias("domain"),
    )


def _label_count(hostname: Column) -> Column:
    return F.regexp_count(hostname, F.lit(r"\.")) + 1


def _last_labels(hostname: Column, count: Column) -> Column:
    return F.call_function("substring_index", hostname, F.lit("."), -count)
