"""Allow or block pages using host and path rules.

Each URL is expanded into host-suffix and path-prefix *lookup expressions*. These are equi-joined
to the rules on a prefix of their SHA-256 digests. The full digest confirms each match, and the
longest matching rule applies. The cost per URL does not grow with the number of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    xxhash64,
)

from casedesk.llm.frames import nest_rows, unnest_rows
from casedesk.operators.lookups import join_skewed
from casedesk.sources.scratch import materialize

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# To handle skew, pages of a hot site are salted by URL and by any id columns of these types.
SALT_TYPES = ("int", "bigint")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Match each page's `url` against rules with `host`, `path` and `verdict` ("allow" or "block").

    The host runs from the first "://" to "/", "?", "#" or the end, with A to Z lowercased. The
    path continues to "?", "#" or the end. Both are empty for a null URL or one without "://".
    A rule matches its host and all subdomains, for paths that start with the rule's path. The
    longest matching rule applies; ties prefer "block", then the lexicographically greater rule.
    Rules without a host or verdict are ignored, and a null path is treated as empty.

    Returns all input rows, including duplicates, with `host`, `path`, `rule` (host and path
    concatenated, or null) and `verdict` (`default` if unmatched), replacing same-named columns.
    """
    if not 1 <= prefix_bytes <= 32:
        raise ValueError("A hash prefix has 1 to 32 bytes.")
    index = materialize(_build_rule_index(rules, prefix_bytes), "url-rules")
    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH, n) for n in (1, 2)
    )
    salt_columns = [
        col("row")[name] for name, dtype in pages.dtypes if dtype in SALT_TYPES
    ]
    parsed = nest_rows(pages, host=_lower(host), path=path)
    parsed = parsed.withColumn("salt", xxhash64("row.url", *salt_columns))

    # Only try host label counts and path lengths that occur in some rule. Their number is bounded
    # by the length of the longest rule, and anything beyond them cannot affect the verdict.
    rule_sizes = index.agg(collect_set("n_labels"), collect_set("path_length")).first()
    label_counts, path_lengths = (sorted(values) or [0] for values in rule_sizes)
    parsed = parsed.withColumn(
        "site",
        struct(
            substring_index("host", ".", -label_counts[-1]).alias("host"),
            substring("path", 1, path_lengths[-1]).alias("path"),
        ),
    )
    sites = parsed.select("site").distinct()
    verdicts = _best_matching_rules(
        _lookup_expressions(sites, label_counts, path_lengths), index, prefix_bytes
    )
    verdicts = materialize(verdicts, "url-verdicts")
    joined = join_skewed(
        parsed, verdicts, "site", "left", source=verdicts, spread_by=["salt"]
    )
    return unnest_rows(
        joined,
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(default)),
    )


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _lower(col("host"))
    path = coalesce("path", lit(""))
    return rules.filter((host != "") & col("verdict").isNotNull()).select(
        substring(_digest(host, path), 1, prefix_bytes).alias("prefix"),
        _digest(host, path).alias("rule_digest"),
        concat(host, path).alias("rule"),
        "verdict",
        size(split(host, r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
    )


def _lookup_expressions(
    sites: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    suffixes = array(
        *(substring_index("site.host", ".", -count) for count in label_counts)
    )
    prefixes = transform(
        lit(path_lengths), lambda length: substring("site.path", 1, length)
    )
    expanded = sites.withColumn("host", explode(array_distinct(suffixes)))
    expanded = expanded.withColumn("path", explode(array_distinct(prefixes)))
    return expanded.select("site", _digest(col("host"), col("path")).alias("digest"))


def _best_matching_rules(
    expressions: DataFrame, index: DataFrame, prefix_bytes: int
) -> DataFrame:
    probes = expressions.withColumn("prefix", substring("digest", 1, prefix_bytes))
    candidates = join_skewed(
        probes, index, "prefix", "inner", source=index, spread_by=["site"]
    )
    precedence = struct(F.length("rule").alias("length"), "verdict", "rule")
    matches = candidates.filter(col("digest") == col("rule_digest"))
    return matches.groupBy("site").agg(F.max(precedence).alias("winner"))


def _digest(host: Column, path: Column) -> Column:
    # A host cannot contain "#", so it is an unambiguous separator in the hash input.
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _lower(host: Column) -> Column:
    return translate(host, UPPER, UPPER.lower())
