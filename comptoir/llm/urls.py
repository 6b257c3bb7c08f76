"""Classify URLs with a host/path rule list, falling back to association rules mined from labels.

Uses only DataFrame functions and Spark's built-in FP-growth; no Python runs on the executors.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.tasks import materialize_and_clean_shuffle
from comptoir.operators.skew import skew_join
from comptoir.session import shuffle_parallelism
from comptoir.sources.tables import from_rows

RULE_LIST_SCHEMA = "host string, path string, verdict string"
MINED_RULES_SCHEMA = (
    "tokens array<string>, anchor string, support long, confidence double,"
    " alike array<struct<token: string, members: array<string>>>"
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return F.translate(
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1), _UPPER, _LOWER
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct tokens such as ``host:shop``, ``path:cart`` and ``query:ref``."""

    def extract_tokens(group: int, prefix: str) -> Column:
        part = F.lower(
            F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
        )
        words = F.regexp_extract_all(part, F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            extract_tokens(1, "host"),
            extract_tokens(2, "path"),
            extract_tokens(3, "query"),
        )
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of the row's ``own`` tokens.

    Rules are looked up in an inverted index keyed on ``anchor``, their rarest token, so a row is
    only compared with rules it is likely to match.
    """
    probes = df.withColumn("anchor", F.explode("own"))
    candidates = skew_join(probes, rules, "anchor", spread_by="own", how="inner")
    return candidates.where(F.size(F.array_except("tokens", "own")) == 0)


def _frequent_tokens(url_tokens: DataFrame, support_threshold: float) -> DataFrame:
    """Group the tokens that are frequent among blocked URLs into equivalence classes.

    The ``members`` of a class occur in exactly the same ``urls``, so its size is bounded by the
    token count of any of those URLs. The longest member is the representative ``token``.
    """
    token_stats = url_tokens.groupBy("token").agg(
        F.count_if("blocked").alias("support"),
        F.count("*").alias("urls"),
        F.bit_xor(F.xxhash64("url")).alias("holders"),
    )
    longest = F.max(F.struct(F.length("token"), "token"))["token"].alias("token")
    token_classes = token_stats.where(F.col("support") >= support_threshold).groupBy(
        "urls", "holders"
    )
    members = F.sort_array(F.collect_list("token")).alias("members")
    return token_classes.agg(longest, members).drop("holders")


def _split_baskets(
    baskets: DataFrame, max_size: int, max_rule_tokens: int
) -> DataFrame:
    """Split long baskets into overlapping baskets of at most ``max_size`` ``items``.

    A long basket is chunked and yields one basket per combination of ``max_rule_tokens`` chunks,
    so any ``max_rule_tokens`` tokens of a URL still occur together in at least one basket.
    """
    chunk_size = max_size // max_rule_tokens
    is_long = F.size("items") > max_size
    sub_baskets = baskets.where(is_long).selectExpr(
        "url", "items AS rest", "slice(items, 1, 0) AS items"
    )
    for remaining_chunks in reversed(range(max_rule_tokens)):
        starts = F.sequence(
            F.lit(1), F.size("rest") - remaining_chunks * chunk_size, F.lit(chunk_size)
        )
        repartitioned = sub_baskets.repartition(
            shuffle_parallelism(baskets.sparkSession), "url", "items"
        )
        sub_baskets = repartitioned.withColumn("start", F.explode(starts)).select(
            "url",
            F.concat("items", F.slice("rest", F.col("start"), chunk_size)).alias(
                "items"
            ),
            F.slice("rest", F.col("start") + chunk_size, F.size("rest")).alias("rest"),
        )
    return baskets.where(~is_long).select("items").union(sub_baskets.select("items"))


def mine_blocking_rules(
    labelled: DataFrame,
    *,
    min_support: float = 0.002,
    min_count: int = 10,
    min_confidence: float = 0.9,
    max_rule_tokens: int = 3,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine association rules that predict blocked pages from combinations of URL tokens.

    ``labelled`` has a ``url`` and a boolean ``blocked`` column. Null labels are ignored, and URLs
    are deduplicated, counting as blocked if any of their labels is true. Returns no rules if there
    are no labels.

    A rule has at most ``max_rule_tokens`` tokens, and its support is the number of blocked URLs
    that contain its ``tokens``. It is kept if its support is at least ``min_count``, at least the
    fraction ``min_support`` of all labelled URLs and at least the fraction ``min_confidence`` of
    the URLs it matches, and if no shorter rule subsumes it. Tokens that occur in exactly the same
    URLs are indistinguishable given the labels, so only the longest is mined, and ``alike`` lists
    the ``members`` that can substitute for it.

    FP-growth would enumerate every subset of a long, common URL, so a URL with more than
    ``basket_tokens`` frequent tokens is split into overlapping baskets of that size. Splitting can
    only overestimate support, and candidates are recounted against the original URLs, so the
    result does not depend on ``basket_tokens``.
    """
    if not 1 <= max_rule_tokens <= basket_tokens:
        raise ValueError("max_rule_tokens must lie between one and basket_tokens")
    urls = (
        labelled.where("blocked IS NOT NULL")
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    examples = materialize_and_clean_shuffle(
        urls.withColumn("own", tokenize_url(F.col("url")))
    )
    total_count, blocked_count = examples.agg(
        F.count("*"), F.count_if("blocked")
    ).first()
    support_threshold = max(min_count, min_support * total_count, 1)
    if blocked_count < support_threshold:
        return from_rows(labelled.sparkSession, [], MINED_RULES_SCHEMA)

    url_tokens = examples.select("url", "blocked", F.explode("own").alias("token"))
    token_classes = materialize_and_clean_shuffle(
        _frequent_tokens(url_tokens, support_threshold)
    )
    frequent = token_classes.drop("members")
    blocked_tokens = skew_join(
        url_tokens.where("blocked"), frequent, "token", spread_by="url", how="inner"
    )
    baskets = blocked_tokens.groupBy("url").agg(
        F.sort_array(F.collect_list("token")).alias("items")
    )
    baskets = materialize_and_clean_shuffle(
        _split_baskets(baskets, basket_tokens, max_rule_tokens)
    )
    support_fraction = min((support_threshold - 0.5) / max(baskets.count(), 1), 1.0)
    itemsets = FPGrowth(minSupport=support_fraction).fit(baskets).freqItemsets
    itemsets = itemsets.where(F.size("items") <= max_rule_tokens)
    itemset_tokens = itemsets.select(
        F.sort_array("items").alias("tokens"), F.explode("items").alias("token")
    )
    anchor = F.min(F.struct("urls", "token"))["token"].alias("anchor")
    candidates = materialize_and_clean_shuffle(
        itemset_tokens.join(frequent, "token").groupBy("tokens").agg(anchor)
    )

    support = F.count_if("blocked").alias("support")
    confidence = F.avg(F.col("blocked").cast("int")).alias("confidence")
    rule_stats = _join_matching_rules(examples.drop("url"), candidates)
    rule_stats = rule_stats.groupBy("tokens", "anchor").agg(support, confidence)
    meets_thresholds = (F.col("support") >= support_threshold) & (
        F.col("confidence") >= min_confidence
    )
    rules = materialize_and_clean_shuffle(rule_stats.where(meets_thresholds))
    redundant = _join_matching_rules(rules.select(F.col("tokens").alias("own")), rules)
    redundant = redundant.where("own != tokens").select(F.col("own").alias("tokens"))
    rule_tokens = rules.join(redundant, "tokens", "left_anti").withColumn(
        "token", F.explode("tokens")
    )
    equivalents = F.sort_array(F.collect_list(F.struct("token", "members"))).alias(
        "alike"
    )
    return materialize_and_clean_shuffle(
        rule_tokens.join(token_classes, "token")
        .groupBy(*rules.columns)
        .agg(equivalents)
    )


def match_rule_list(pages: DataFrame, rule_list: DataFrame) -> DataFrame:
    """Return the ``rule`` and ``verdict`` for each distinct ``url`` that matches the rule list.

    A rule matches its host and all subdomains when the URL path starts with the rule's path. The
    longest match wins, with ties going to a blocking rule. A null path matches all paths, and a
    rule without a host or verdict is ignored.
    """
    host = F.translate("host", _UPPER, _LOWER)
    path = F.coalesce("path", F.lit(""))
    rules = rule_list.select(host, path, "verdict").toDF("suffix", "prefix", "verdict")
    rules = materialize_and_clean_shuffle(
        rules.where("suffix != '' AND verdict IS NOT NULL").distinct()
    )
    max_labels = rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1

    url = F.col("url")
    urls = pages.select(url).distinct()
    urls = urls.select(
        url,
        F.split(extract_host(url), r"\.").alias("labels"),
        extract_path(url).alias("path"),
    )
    depths = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels)))
    suffixes = F.transform(
        depths, lambda depth: F.array_join(F.slice("labels", -depth, depth), ".")
    )
    probes = urls.select(url, "path", F.explode(suffixes).alias("suffix"))
    host_matches = skew_join(probes, rules, "suffix", spread_by=url, how="inner")
    rule = F.concat("suffix", "prefix").alias("rule")
    longest = F.max(
        F.struct(F.length(rule), F.col("verdict") == "block", rule, "verdict")
    )
    best_matches = (
        host_matches.where(F.startswith("path", "prefix"))
        .groupBy(url)
        .agg(longest.alias("longest"))
    )
    return best_matches.select(url, "longest.rule", "longest.verdict")


def _match_mined_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-confidence ``mined_rule`` per matching ``url``, using that URL's tokens."""
    token_classes = rules.select(F.inline("alike")).distinct()
    token_lookup = materialize_and_clean_shuffle(
        token_classes.select("token", F.explode("members").alias("member")).distinct()
    )
    url_tokens = (
        pages.select("url")
        .distinct()
        .withColumn("member", F.explode(tokenize_url(F.col("url"))))
    )
    tokens_by_url = skew_join(
        url_tokens, token_lookup, "member", spread_by="url", how="inner"
    ).groupBy("url")
    member_list = F.collect_list(F.struct(F.length("member"), "member", "token"))
    tokens_by_url = tokens_by_url.agg(
        F.sort_array(member_list, asc=False).alias("held")
    )
    matches = _join_matching_rules(
        tokens_by_url.withColumn("own", F.col("held.token")), rules.drop("alike")
    )

    def to_url_token(token: Column) -> Column:
        return F.element_at("held.member", F.array_position("own", token).cast("int"))

    tokens = F.sort_array(F.transform("tokens", to_url_token)).alias("tokens")
    best_rule = F.max(F.struct("confidence", "support", tokens))["tokens"].alias(
        "mined_rule"
    )
    return matches.groupBy("url").agg(best_rule)


def classify_urls(
    pages: DataFrame, rule_list: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule``.

    ``rule_list`` (``RULE_LIST_SCHEMA``) takes precedence; see :func:`match_rule_list`. Any other
    URL is blocked if it contains every token, or an ``alike`` equivalent, of a rule from
    :func:`mine_blocking_rules`, and is allowed otherwise. ``mined_rule`` holds the URL's tokens
    that match the highest-confidence mined rule, regardless of the rule list's verdict.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Every row is
    classified, including duplicates and rows with a null id. Other columns are dropped. Empty
    input gives an empty result, and with no rules every URL is allowed.
    """
    url = F.col("url")
    mined_matches = _match_mined_rules(pages, mined_rules)
    matches = materialize_and_clean_shuffle(
        match_rule_list(pages, rule_list).join(mined_matches, "url", "full")
    )
    mined_verdict = F.when(F.col("mined_rule").isNull(), "allow").otherwise("block")
    return skew_join(
        pages.select("page_id", url), matches, "url", spread_by="page_id"
    ).select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        F.coalesce("verdict", mined_verdict).alias("verdict"),
        "mined_rule",
    )
