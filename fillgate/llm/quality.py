"""Document quality rules: per-document metrics and per-host boilerplate removal.

Uses only built-in Spark expressions. Only line hashes are shuffled for counting, and each text is
rewritten in place using its host's list of frequent hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgate.llm.frames import AliasedTable, let, columns_by_name, with_struct_fields
from fillgate.llm.words import WORD_PATTERN, word_count, split_words
from fillgate.operators.joins import join_lookup
from fillgate.workspace import materialize

SYMBOL = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base rules if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of its words are in repeated n-grams of `repeat_window` words.

    A line is boilerplate if its document frequency within a host exceeds both the count
    `max_line_documents` and the fraction `max_line_share`. A document is `depleted` if boilerplate
    removal drops more than `max_removed_percent` of its words, or leaves fewer than `min_words`.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_share: float = 0.01
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Remove boilerplate lines from each text and add quality metrics and a `kept` flag.

    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` and `base_failed` describe
    the original text. `n_removed_lines`, `n_removed_words` and `depleted` describe the removal.

    No rows are dropped. Identical texts count as one document, so duplicates do not turn their own
    lines into boilerplate. Rows with a null host are grouped as one host. Null or empty text is
    unchanged, has zero words and fails. Lines with no words are never removed. A count equal to its
    threshold passes. Other columns pass through unless an output column has the same name.
    """
    table = AliasedTable(docs, text_col, host_col)
    text = table[text_col]
    df = table.rows.withColumn("host", table[host_col])
    boilerplate = find_boilerplate_lines(df.select("host", text.alias("text")), rules)
    hashes_by_host = boilerplate.groupBy("host").agg(
        F.sort_array(F.collect_list("line")).alias("listed")
    )
    df = join_lookup(df, hashes_by_host, ["host"], nulls_match=True)
    df = with_struct_fields(df, _remove_lines(text, F.col("listed"))).drop("listed")
    df = with_struct_fields(
        df, _compute_metrics(F.coalesce(text, F.lit("")), rules.repeat_window)
    )

    num_words = F.col("n_words")
    num_removed = F.col("n_removed_words")
    too_repetitive = (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * num_words
    )
    base_failed = (num_words < rules.min_words) | too_repetitive
    too_short_after_removal = (num_removed > 0) & (
        num_words - num_removed < rules.min_words
    )
    depleted = too_short_after_removal | (
        100 * num_removed > rules.max_removed_percent * num_words
    )
    output_cols = {
        text_col: F.coalesce("shortened", text),
        **columns_by_name(
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
        ),
        "base_failed": base_failed,
        **columns_by_name("n_removed_lines", "n_removed_words"),
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    return table.restore(df, output_cols)


def find_boilerplate_lines(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate `line` hashes per `host`, with the number of `documents` they are in.

    Regardless of its size, a host yields at most (mean lines per document / `max_line_share`) rows.
    """
    # Add a null sentinel line to every document; its count is the host's total document count.
    line_hashes = F.array_union(
        F.transform(_split_lines(F.col("text")), _line_hash), F.array(F.lit(None))
    )
    line_counts = materialize(
        texts.select(
            "host", F.xxhash64("text").alias("document"), line_hashes.alias("lines")
        )
        .select("host", "document", F.explode_outer("lines").alias("line"))
        .groupBy("host", "line")
        .agg(F.count_distinct("document").alias("documents"))
        .filter(F.col("documents") > rules.max_line_documents),
        "line-counts",
    )
    host_sizes = line_counts.filter(F.col("line").isNull()).select(
        "host", F.col("documents").alias("size")
    )
    line_counts = join_lookup(
        line_counts.filter(F.col("line").isNotNull()),
        host_sizes,
        ["host"],
        nulls_match=True,
    )
    return line_counts.filter(
        F.col("documents") > rules.max_line_share * F.col("size")
    ).drop("size")


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_hash(line: Column) -> Column:
    """Hash a line after normalizing case, whitespace and numbers. Return null if it has no words."""
    needs_normalization = line.contains("  ") | line.rlike(r"[\x09-\x0D0-9]")
    collapsed = F.regexp_replace(F.regexp_replace(line, r"\s+", " "), "[0-9]+", "0")
    normalized = F.lower(F.trim(F.when(needs_normalization, collapsed).otherwise(line)))
    return F.when(line.rlike(WORD_PATTERN), F.xxhash64(normalized))


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Check whether a sorted array contains a value using binary search."""
    levels = F.sequence(F.log2(F.size(sorted_array)).cast("int"), F.lit(0))

    def search(target: Column) -> Column:
        def advance(index: Column, level: Column) -> Column:
            next_index = index + F.call_function("shiftleft", F.lit(1), level)
            return F.when(
                F.get(sorted_array, next_index) <= target, next_index
            ).otherwise(index)

        return F.get(sorted_array, F.aggregate(levels, F.lit(0), advance)).eqNullSafe(
            target
        )

    return sorted_array.isNotNull() & let(value, search)


def _remove_lines(text: Column, boilerplate_hashes: Column) -> Column:
    """Remove boilerplate lines. Return the `shortened` text (null if unchanged) and removal counts."""

    def flag_line(line: Column) -> Column:
        return F.struct(
            line.alias("line"),
            _sorted_array_contains(_line_hash(line), boilerplate_hashes).alias("goes"),
        )

    def drop_flagged_lines(lines: Column) -> Column:
        removed_lines = F.filter(lines, lambda entry: entry["goes"])["line"]
        remaining_lines = F.filter(lines, lambda entry: ~entry["goes"])["line"]
        return F.struct(
            F.when(F.size(removed_lines) > 0, F.concat_ws("\n", remaining_lines)).alias(
                "shortened"
            ),
            F.size(removed_lines).cast("long").alias("n_removed_lines"),
            word_count(F.concat_ws(" ", removed_lines)).alias("n_removed_words"),
        )

    return let(F.transform(_split_lines(text), flag_line), drop_flagged_lines)


def _compute_metrics(text: Column, window: int) -> Column:
    non_blank_lines = F.filter(
        _split_lines(text), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": let(
                _windows(words, window),
                lambda hashes: _count_repeated_words(hashes, window),
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    return let(split_words(text), build_metrics)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _windows(items: Column, width: int, item_width: int = 1) -> Column:
    """Hash every sliding window of `width` words, given items that each span `item_width` words."""
    if item_width == width:
        return items
    step = min(item_width, width - item_width)
    count = F.greatest(F.size(items) - step, F.lit(0))
    left_items = F.slice(items, 1, count)
    right_items = F.slice(items, step + 1, count)
    pair_hashes = F.zip_with(
        left_items, right_items, lambda left, right: F.xxhash64(left, right)
    )
    return let(pair_hashes, lambda hashes: _windows(hashes, width, item_width + step))


def _count_repeated_words(window_hashes: Column, width: int) -> Column:
    """Count the words covered by repeated windows, skipping the sort if there are no repeats."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_entries, index + offset)["hash"] for offset in (-1, 1)
            )
            return entry["hash"].eqNullSafe(prev_hash) | entry["hash"].eqNullSafe(
                next_hash
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(width))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    entries = F.transform(
        window_hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
    )
    starts = let(F.sort_array(entries), find_duplicate_starts)
    return F.when(
        _count_duplicates(window_hashes) > 0, let(starts, count_covered_words)
    ).otherwise(0)
