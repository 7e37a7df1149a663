"""URL filtering by allow and block rules, using an equi-join on short hash prefixes.

Each URL is expanded into (host suffix, path prefix) expressions, limited to the label counts and
path lengths that occur in the rules. These are joined to the rules on the leading bytes of their
SHA-256 digests. Matches are verified against the full digest, and the most specific rule applies.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.llm.frames import AliasedTable, columns_by_name
from fillgate.operators.joins import join_lookup
from fillgate.workspace import ensure_checkpointed

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples."""
    schema = pa.schema(dict.fromkeys(("verdict", "host", "path"), pa.string()))
    records = [dict(zip(schema.names, rule, strict=True)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` (null if none) and `verdict`.

    `rules` has `verdict`, `host` and `path` columns and may be of any size. A rule matches its host
    and all subdomains, ignoring ASCII case, if its path is a prefix of the URL's path. The longest
    rule takes precedence; ties prefer the longer host, then a block rule. A null rule path is
    treated as empty, and rules without a host or verdict are ignored.

    All input rows are returned, including duplicates. A URL that is null or has no `://` gets an
    empty host and path and the default verdict. Other columns are preserved unless an output
    column of the same name overwrites them.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be from 1 to 7.")
    table = AliasedTable(pages, url_col)
    url = F.coalesce(table[url_col], F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    urls = table.rows.withColumns({"host": _ascii_lower(host), "path": path})

    valid_rules = ensure_checkpointed(
        rules.select("verdict", _ascii_lower(F.col("host")).alias("host"), "path")
        .fillna({"path": ""})
        .filter(F.col("verdict").isNotNull() & (F.col("host") != ""))
        .distinct()
    )
    rule = F.concat("host", "path")
    rule_entry = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        "verdict",
        rule.alias("rule"),
        "digest",
    )
    rules_by_prefix = (
        _with_digests(valid_rules, F.col("host"), F.col("path"), prefix_bytes)
        .groupBy("prefix")
        .agg(F.collect_list(rule_entry).alias("entries"))
    )

    prefix_matches = join_lookup(
        _hash_url_expressions(urls, valid_rules, prefix_bytes),
        rules_by_prefix,
        ["prefix"],
        "inner",
    )
    digest_matches = F.filter(
        "entries", lambda entry: entry["digest"] == F.col("digest")
    )
    best_matches = (
        prefix_matches.select("host", "path", F.explode(digest_matches).alias("entry"))
        .groupBy("host", "path")
        .agg(F.max(F.col("entry").dropFields("digest")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    output_cols = {
        **columns_by_name("host", "path", "rule"),
        "verdict": F.coalesce("verdict", F.lit(default)),
    }
    return table.restore(join_lookup(urls, best_matches, ["host", "path"]), output_cols)


def _hash_url_expressions(
    urls: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Hash each URL's (host suffix, path prefix) expressions.

    The longest rule bounds the size of the two sets collected to the driver.
    """
    label_count = F.size(F.split("host", r"\."))
    path_length = F.length("path")
    host_depths, path_lengths = rules.agg(
        F.collect_set(label_count), F.collect_set(path_length)
    ).first()

    def explode_up_to(values: list[int], limit_col: str) -> Column:
        return F.explode(
            F.filter(F.lit(values).cast("array<int>"), lambda n: n <= F.col(limit_col))
        )

    expanded = (
        urls.select(
            "host", "path", label_count.alias("labels"), path_length.alias("length")
        )
        .withColumn("depth", explode_up_to(host_depths, "labels"))
        .withColumn("cut", explode_up_to(path_lengths, "length"))
    )
    host_suffix = F.expr("substring_index(host, '.', -depth)")
    path_prefix = F.left("path", "cut")
    return _with_digests(expanded, host_suffix, path_prefix, prefix_bytes).select(
        "host", "path", "digest", "prefix"
    )


def _with_digests(
    df: DataFrame, host: Column, path: Column, prefix_bytes: int
) -> DataFrame:
    # "?" is a safe delimiter because it cannot appear in a URL's host or path.
    hashed = df.withColumn("digest", F.sha2(F.concat_ws("?", host, path), 256))
    prefix = F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("long")
    return hashed.withColumns({"prefix": prefix, "digest": F.unhex("digest")})


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())
