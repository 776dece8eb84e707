"""Match URLs against allowlists and blocklists of any size using an equi-join.

Each URL is expanded into the expressions a rule could match: a host suffix starting at a label
boundary, combined with a path prefix. Only label counts and path lengths that occur in the rules
are generated. The join key is the first 32 bits of the SHA-256 digest, and matches are verified
against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    expr,
    left,
    length,
    lit,
    max_by,
    regexp_count,
    regexp_extract,
    sha2,
    struct,
    substring,
    translate,
    when,
)

from farehouse.files.scratch import materialize
from farehouse.operators.joins import broadcast_if_small

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_digits: int = 8
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to a DataFrame with a ``url`` column.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; the path
    continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule takes precedence, then the one with the
    longer host, then a block rule. If none matches, ``rule`` is null and the verdict is ``default``.
    Rules without a host or verdict are ignored, and a null path matches every path. All rows are
    returned, including duplicates, and existing columns with the four output names are replaced.
    Empty input gives an empty result. ``prefix_digits`` is the length of the join key in
    hexadecimal digits and does not affect the result.
    """
    url = coalesce("url", lit(""))
    pages = pages.drop("rule", "verdict").withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _URL_PATTERN, 1)),
            "path": regexp_extract(url, _URL_PATTERN, 2),
        }
    )
    rules = _deduplicate_rules(rules)
    expressions = _hash_url_expressions(pages.select("host", "path").distinct(), rules)
    rule_lookup = rules.select(
        _hash_prefix("digest", prefix_digits),
        col("digest").alias("rule_digest"),
        concat("host", "path").alias("rule"),
        length("host").alias("host_length"),
        "verdict",
    )
    # Compare digests in the aggregate, because Spark would push an equality filter into the join key.
    is_digest_match = col("digest") == col("rule_digest")
    precedence = when(
        is_digest_match, struct(length("rule"), "host_length", "rule", "verdict")
    )
    best_matches = (
        expressions.select("*", _hash_prefix("digest", prefix_digits))
        .join(broadcast_if_small(rule_lookup), "prefix")
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    pages_with_rules = pages.join(
        materialize(best_matches).hint("shuffle_hash"), ["host", "path"], "left"
    )
    verdict = coalesce("verdict", lit(default)).alias("verdict")
    return pages_with_rules.select(pages["*"], "rule", verdict)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.filter((col("host") != "") & col("verdict").isNotNull()).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    strictest_verdict = max_by("verdict", struct(col("verdict") == BLOCK, "verdict"))
    deduplicated = normalized.groupBy("host", "path").agg(
        strictest_verdict.alias("verdict")
    )
    return materialize(
        deduplicated.withColumn("digest", _digest(col("host"), col("path")))
    )


def _hash_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each URL into host-suffix/path-prefix expressions and compute a ``digest`` for each."""
    n_labels = regexp_count("host", lit(r"\.")) + 1
    # Safe to collect: the size of both lists is bounded by the length of the longest rule.
    depths, lengths = rules.agg(
        collect_set(n_labels), collect_set(length("path"))
    ).first()

    def explode_up_to(values: list[int], max_value: Column) -> Column:
        return explode(
            F.filter(lit(sorted(values)).cast("array<int>"), lambda n: n <= max_value)
        )

    host_suffix = expr("substring_index(host, '.', -depth)")
    return (
        urls.withColumn("depth", explode_up_to(depths, n_labels))
        .withColumn("length", explode_up_to(lengths, length("path")))
        .select(
            "host", "path", _digest(host_suffix, left("path", "length")).alias("digest")
        )
    )


def _digest(host: Column, path: Column) -> Column:
    # The separator is unambiguous because a parsed host or path cannot contain it.
    return sha2(concat_ws("#", host, path), 256)


def _hash_prefix(digest_col: str, digits: int) -> Column:
    return conv(substring(digest_col, 1, digits), 16, 10).cast("long").alias("prefix")


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())
