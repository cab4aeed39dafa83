"""Classify URLs with allow and block rules, falling back to host reputation when no rule matches.

A host's bad-page rate is estimated with hierarchical empirical Bayes. Its labelled pages update a beta prior centred on
its registered domain. The domain's prior is centred on its suffix, and the suffix's prior on the whole crawl. The prior
strength at each level is estimated from the variance between that level's members. As a result, a single bad page does
not get a host blocked, while a new subdomain of a bad domain starts with a poor reputation.
"""

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    greatest,
    length,
    lit,
    log,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from sensorgrid.operators.lookup import Lookup
from sensorgrid.runtime import checkpoint

ALLOW, BLOCK = "allow", "block"

# Common two-label suffixes under which anyone can register a name.
PUBLIC_SUFFIXES = (
    *(
        "ac.jp",
        "ac.uk",
        "blogspot.com",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
        "com.au",
    ),
    *(
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "github.io",
        "gov.uk",
        "net.au",
        "org.au",
        "org.uk",
        "wordpress.com",
    ),
)

# Most country-code TLDs also register names under these second-level domains, such as com.sg and co.il.
_COUNTRY_SUFFIX_PATTERN = r"\.(ac|co|com|edu|go|gob|gov|mil|ne|net|or|org)\.[a-z]{2}$"

_HOST_LEVELS = ("suffix", "domain", "name")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Minimum and maximum prior strength, as an equivalent number of labelled pages.
_WEAKEST, _STRONGEST = 2.0, 1000.0


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text between the first ``://`` and the path, query or fragment, or "" if absent."""
    host = regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Return the text between the host and the query or fragment, or "" if absent."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Mapping[str, str],
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's reputation for each page.

    `pages` has ``page_id`` and ``url`` columns. `rules` maps a host and path prefix such as ``example.org/es/`` to
    allow or block. A rule matches URLs on its host or any subdomain whose path starts with that prefix. The longest
    matching rule wins, with ties broken by the longer host. If no rule matches, a page is blocked when the lower bound
    from `compute_host_reputation` exceeds `max_bad_share`.

    A null or malformed URL has an empty host and path. It matches no rule, and the empty host is scored like any other.
    If `outcomes` is empty, only rules can block a page. Duplicate rows each get a verdict, and other columns are
    ignored.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK} or any(
        rule.find("/") < 1 for rule in rules
    ):
        raise ValueError("A rule is a host followed by a path, and says allow or block")
    url = col("url")
    parsed = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    hosts = compute_host_reputation(parsed, outcomes, confidence, public_suffixes)
    hosts_with_rules = hosts.join(_match_rules_to_hosts(hosts, rules), "host", "left")
    best_match = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule["path"]))
    )
    reputation_verdict = when(col("bad_share_bound") > max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    return (
        Lookup.of(hosts_with_rules)
        .attach(parsed, ["host"])
        .select(
            "page_id",
            "host",
            "path",
            best_match["rule"].alias("rule"),
            coalesce(best_match["verdict"], reputation_verdict).alias("verdict"),
            "n_labelled",
            "bad_share",
            "bad_share_bound",
        )
    )


def compute_host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return ``n_labelled``, the posterior mean ``bad_share`` and its lower bound ``bad_share_bound`` per ``host``.

    The result covers the hosts in both inputs. `outcomes` has a ``url`` and a ``bad`` label; null labels are not
    counted. Hosts that differ only in user info, port or a trailing dot share their counts. The bound is the beta
    quantile, approximated on the logit scale.
    """
    labelled = outcomes.select(
        extract_host(col("url")).alias("host"), col("bad").cast("boolean")
    )
    counts = (
        labelled.unionByName(hosts.select("host"), allowMissingColumns=True)
        .groupBy("host")
        .agg(count("bad").alias("n"), count_if("bad").alias("n_bad"))
    )
    counts = checkpoint(_with_host_levels(counts, public_suffixes))
    # Pages within a domain are correlated, so cap each domain's effective sample size for its suffix at a few pages.
    scale = (_WEAKEST + 1) / (F.sum("n") + _WEAKEST)
    domains = counts.groupBy("suffix", "domain").agg(
        *((F.sum(name) * scale).alias(name) for name in ("n", "n_bad"))
    )
    n, n_bad = domains.select(F.sum("n"), F.sum("n_bad")).first()
    weight = (n or 0) + 1.0
    posteriors = domains.withColumns(
        {"mean": lit(((n_bad or 0) + 0.5) / weight), "weight": lit(weight)}
    )
    for level in _HOST_LEVELS:
        posteriors = _compute_posteriors(posteriors, level).attach(counts, [level])
    alpha = col("mean") * col("weight")
    beta = (1 - col("mean")) * col("weight")
    logit = (
        log(alpha)
        - log(beta)
        - NormalDist().inv_cdf(confidence) * sqrt(1 / (alpha + 0.5) + 1 / (beta + 0.5))
    )
    return posteriors.select(
        "host",
        "n_labelled",
        col("mean").alias("bad_share"),
        (1 / (1 + exp(-logit))).alias("bad_share_bound"),
    )


def _with_host_levels(hosts: DataFrame, public_suffixes: Sequence[str]) -> DataFrame:
    """Add each host's normalized ``name``, registered ``domain`` and ``suffix``. An IP address is its own domain."""
    name = col("name")
    depths = sorted({suffix.count(".") + 1 for suffix in public_suffixes}, reverse=True)
    depth_cases = [
        when(substring_index(name, ".", -depth).isin(*public_suffixes), depth)
        for depth in depths
    ]
    depth_cases.append(when(name.rlike(_COUNTRY_SUFFIX_PATTERN), 2))
    depth = coalesce(*depth_cases, lit(1))
    is_ip_address = name.rlike(r"^(\[.*|[\d.]+)$")

    def take_last_labels(n_labels: Column) -> Column:
        return call_function("substring_index", name, lit("."), -n_labels)

    return hosts.withColumn(
        "name", regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    ).withColumns(
        {
            "domain": when(is_ip_address, name).otherwise(take_last_labels(depth + 1)),
            "suffix": when(is_ip_address, "").otherwise(take_last_labels(depth)),
        }
    )


def _compute_posteriors(hosts: DataFrame, level: str) -> Lookup:
    """Shrink the bad-page rate of each member of `level` towards its parent's ``mean``.

    ``weight`` is the effective sample size of a mean, in labelled pages. A parent's uncertainty propagates to its
    members.
    """
    by_member = hosts.groupBy(level, "mean", "weight")
    members = checkpoint(
        by_member.agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"))
    )
    n = col("n").cast("double")
    n_bad = col("n_bad")
    mean = col("mean")
    # Method of moments: the intraclass correlation between two pages of one member is 1 / (strength + 1).
    pair_products = (
        (n_bad - n * mean) ** 2 - n_bad * (1 - mean) ** 2 - (n - n_bad) * mean**2
    )
    inverse_n = 1 / greatest(n, lit(1.0))
    estimate = try_divide(
        F.sum(inverse_n * pair_products),
        F.sum(inverse_n * n * (n - 1) * mean * (1 - mean)),
    )
    correlation = members.select(estimate).first()[0] or 0.0
    strength = max(1 / max(correlation, 1 / (_STRONGEST + 1)) - 1, _WEAKEST)
    return Lookup.of(
        members.select(
            level,
            col("n").alias("n_labelled"),
            ((n_bad + strength * mean) / (n + strength)).alias("mean"),
            (
                1
                / (
                    1 / (n + strength)
                    + (strength / (n + strength)) ** 2 / col("weight")
                )
            ).alias("weight"),
        )
    )


def _match_rules_to_hosts(hosts: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Collect the ``rules`` that apply to each host, using an equi-join on hostname suffixes."""
    parts = {rule: rule.partition("/") for rule in rules}
    rows = [
        (host.lower(), slash + path, rule, rules[rule])
        for rule, (host, slash, path) in parts.items()
    ]
    rules_df = hosts.sparkSession.createDataFrame(
        rows, "ending string, path string, rule string, verdict string"
    )
    depths = {suffix.count(".") + 1 for suffix, *_ in rows} or {1}
    suffixes = array_distinct(
        array(*(substring_index("host", ".", -depth) for depth in depths))
    )
    ranked = struct(
        length("rule").alias("length"),
        length("ending").alias("depth"),
        "path",
        "rule",
        "verdict",
    )
    matches = hosts.select("host", explode(suffixes).alias("ending")).join(
        rules_df, "ending"
    )
    return matches.groupBy("host").agg(collect_list(ranked).alias("rules"))
