"""Allowing or blocking URLs in built-in expressions: by listed rules first, and else by the host's reputation.

A host's share of bad pages has a beta prior that is centred on what the *other* hosts of its registered
domain show. The domain's prior comes from its suffix in the same way, and the suffix's from all pages. How
strongly each level is pulled towards its parent is estimated from the data. So a host with few labels is
judged mostly by its relatives, and one with many by itself.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.expressions import ascii_lower
from tallymill.llm.rows import merge_columns, store
from tallymill.llm.suffixes import default_rules, add_registered_domains
from tallymill.operators.columns import evaluate_once, unique_column_name
from tallymill.operators.skew import lookup_join

MAX_BAD_SHARE = 0.3

# The limits of a prior's weight, in pages. The upper one applies where siblings differ no more than by chance.
MIN_PRIOR_PAGES, MAX_PRIOR_PAGES = 2.0, 200.0

_HOST_HIERARCHY = ("host", "domain", "suffix", "everything")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Gives its verdict to the URLs of a host and all its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in ("allow", "block")
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"A rule is 'allow' or 'block' and a lower-case host, not {self.verdict} {self.name}."
            )

    @classmethod
    def parse(cls, text: str) -> "UrlRule":
        """Read a rule such as ``block example.com/en/``."""
        verdict, _, name = text.strip().partition(" ")
        host, slash, path = name.partition("/")
        return cls(verdict, host, slash + path)

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased. Empty without one."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = MAX_BAD_SHARE,
    confidence: float = 0.95,
    suffix_rules: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_bound`` to every page's ``url``.

    Of the rules that fit, the longest decides, and of equally long ones the first. Without one, a page is
    blocked if its host's share of bad pages is above ``max_bad_share`` with the given posterior confidence.
    ``outcomes`` has a ``url`` and ``is_bad`` per labelled page; with none at all, no host is blocked at the
    default settings. ``suffix_rules`` decide which hosts are relatives; see ``suffixes``.

    URLs that are null or have no ``://`` share the empty host and path, and long ones are read whole. Every row is
    kept, repeated ones too, so an empty table gives no rows. Columns of the same names are replaced.
    """
    names = {
        stem: unique_column_name(stem, pages) for stem in ("host", "path", "posterior")
    }
    host, path, posterior = map(F.col, names.values())
    located = pages.withColumns(
        {names["host"]: url_host(F.col("url")), names["path"]: url_path(F.col("url"))}
    )
    reputations = compute_host_reputations(pages, outcomes, suffix_rules).select(
        "host", F.struct("alpha", "beta")
    )
    renamed = reputations.toDF(names["host"], names["posterior"])
    rows = lookup_join(
        evaluate_once(located, names["host"]), renamed, [names["host"]], "left"
    )

    def ruling(rule: UrlRule) -> Column:
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        return F.when(
            fits,
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )

    bound = beta_lower_bound(posterior.alpha, posterior.beta, confidence)
    by_reputation = F.when(bound > max_bad_share, "block").otherwise("allow")
    decision = F.coalesce(
        *map(ruling, sorted(rules, key=lambda rule: -len(rule.name))),
        F.struct(
            F.lit(None).cast("string").alias("rule"), by_reputation.alias("verdict")
        ),
    )
    added = {
        "host": host,
        "path": path,
        "rule": decision.rule,
        "verdict": decision.verdict,
    }
    mean = posterior.alpha / (posterior.alpha + posterior.beta)
    return rows.select(
        merge_columns(pages, **added, bad_share=mean, bad_share_bound=bound)
    )


def compute_host_reputations(
    pages: DataFrame, outcomes: DataFrame, suffix_rules: DataFrame | None = None
) -> DataFrame:
    """Per host of either table: its ``labelled`` and ``bad`` pages, and its posterior's ``alpha`` and ``beta``."""
    seen = outcomes.select("url", "is_bad").unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    counted = seen.groupBy(url_host(F.col("url")).alias("host"))
    counts = counted.agg(
        F.count("is_bad").alias("labelled"), F.count_if("is_bad").alias("bad")
    )
    rules = default_rules(pages.sparkSession) if suffix_rules is None else suffix_rules
    hosts = store(
        add_registered_domains(store(counts), rules).withColumn(
            "everything", F.lit(True)
        )
    )

    # Upwards: a child's pages are alike, so however many it has, it tells its parent only a limited amount.
    labelled = F.col("labelled")
    bad = F.col("bad")
    worth = F.col("worth")
    nodes, levels = hosts, []
    for level, *ancestors in (
        _HOST_HIERARCHY[depth:] for depth in range(len(_HOST_HIERARCHY) - 1)
    ):
        weight = _estimate_prior_weight(nodes, ancestors[0])
        children = nodes.withColumn("worth", (weight + 1) / (weight + labelled))
        levels.append((level, ancestors[0], weight, children))
        totals = F.sum(worth * labelled).alias("labelled"), F.sum(worth * bad).alias(
            "bad"
        )
        nodes = store(children.groupBy(*ancestors).agg(*totals))

    # Downwards: a prior is no firmer than what the parent knows without the child.
    posteriors = nodes.withColumns({"alpha": bad + 1, "beta": labelled - bad + 1})
    for level, parent, weight, children in reversed(levels):
        known = F.col("alpha") + F.col("beta") - worth * labelled
        centre = (F.col("alpha") - worth * bad) / known
        firmness = weight * known / (weight + known + 1)
        alpha = firmness * centre + bad
        beta = firmness * (1 - centre) + labelled - bad
        joined = lookup_join(
            children, posteriors.select(parent, "alpha", "beta"), [parent]
        )
        posteriors = joined.select(
            level, labelled, bad, alpha.alias("alpha"), beta.alias("beta")
        )
    return store(posteriors)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """The value that a beta variable exceeds with this probability, by Paulson's cube-root approximation.

    It is good to about 0.01 for shapes from 1 up. Where a shape is too small for it, the bound errs towards 0.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(1 / 3))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    margin = (1 - a) ** 2 - z**2 * a
    odds = (
        alpha
        / beta
        * (margin / ((1 - a) * (1 - b) + z * F.sqrt(margin * b + (1 - b) ** 2 * a)))
        ** 3
    )
    return F.when((a < 1) & (margin > 0), 1 - 1 / (1 + odds)).otherwise(0.0)


def propagate_labels_to_pages(
    pages: DataFrame, documents: DataFrame, labels: DataFrame
) -> DataFrame:
    """Carry labels over from documents to the pages that show their text. Returns ``url`` and ``is_bad``.

    A page shows a document if its paragraphs have the same letters and digits. It is bad if most of that
    text's labels say low quality or toxic, so a tie is not bad. Null labels, ids and texts link nothing. A page
    that is repeated with the same URL and text is one outcome, and if any table is empty there are none.
    """

    def digest(text: Column) -> Column:
        return F.xxhash64(F.regexp_replace(text, r"[^\p{L}\p{N}]+", "")).alias(
            "content"
        )

    is_bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    votes = store(
        labels.filter(is_bad.isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(is_bad).alias("badness"))
    )
    labelled = lookup_join(documents.select("doc_id", "text"), votes, ["doc_id"])
    texts = labelled.filter(F.col("text").rlike(r"[\p{L}\p{N}]")).groupBy(
        digest(F.col("text"))
    )
    verdicts = store(texts.agg((F.avg("badness") > 0.5).alias("is_bad")))

    paragraph = r"(?is)<p(?:\s[^<>]*)?>(.*?)(?=</?(?:p|div|article|section|footer|body)[\s>]|\z)"
    shown = F.array_join(F.regexp_extract_all("html", F.lit(paragraph)), "")
    contents = store(
        pages.select(
            "url", digest(F.regexp_replace(shown, r"<[^<>]*>|&#?\w+;", ""))
        ).distinct()
    )
    return lookup_join(contents, verdicts, ["content"]).select("url", "is_bad")


def _estimate_prior_weight(children: DataFrame, parent: str) -> float:
    """The prior's weight, by the method of moments: from how much more siblings differ than by chance."""
    share = F.col("bad") / F.col("labelled")
    moments = [
        F.count("*"),
        F.avg(share),
        F.var_samp(share),
        F.avg(share * (1 - share) / (F.col("labelled") - 1)),
    ]
    families = (
        children.filter(F.col("labelled") >= 2)
        .groupBy(parent)
        .agg(F.array(*moments).alias("moments"))
    )
    size, mean, variance, by_chance = (
        F.col("moments")[index] for index in range(len(moments))
    )
    true_variance = F.sum((size - 1) * (variance - by_chance))
    largest_possible = F.sum((size - 1) * (mean * (1 - mean) + variance / size))
    correlation = families.agg(F.try_divide(true_variance, largest_possible)).first()[0]
    if not correlation or correlation < 0:
        return MAX_PRIOR_PAGES
    # Rounding keeps the order in which the sums were added up from showing in the results.
    return round(min(max(1 / correlation - 1, MIN_PRIOR_PAGES), MAX_PRIOR_PAGES), 3)
