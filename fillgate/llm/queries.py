"""Queries that run the corpus operators with production settings, given `(spark, data_dir)`.

They read `documents`, `embeddings` and `pages` from `data_dir` and summarize each operator's output
as counts and digests that are easy to store and compare between runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.llm import chat
from fillgate.llm.digests import compute_digests_in_memory, compute_digests_streaming
from fillgate.llm.frames import let, spread, with_struct_fields
from fillgate.llm.mixing import round_robin_weights, mix_sources
from fillgate.llm.near_duplicates import SimilarityRule, near_duplicate_components
from fillgate.llm.packing import pack_documents
from fillgate.llm.quality import apply_quality_rules
from fillgate.llm.sharding import assign_shards, numbered_shards, write_shards
from fillgate.llm.substrings import remove_repeated_passages
from fillgate.llm.tokens import resolve_tokenizer_path
from fillgate.llm.top_k import exact_top_k, quantize
from fillgate.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rules_df
from fillgate.llm.words import split_words
from fillgate.operators.joins import join_lookup
from fillgate.sources.tables import load_table
from fillgate.workspace import ensure_checkpointed, scratch_folder

SOURCE_WEIGHTS = round_robin_weights(1, 2, 3)
VOCABULARY, END_ID = "word_bpe_49k.json", 2
QUANTIZATION_SCALE = 64
QUERY_SPACING = 20
NEIGHBOURS = 20
MAX_JOINED_BYTES = 32 << 20
SHARDS = numbered_shards(64)
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `documents` table with enough partitions to use all cores."""
    return spread(load_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count `taken` from each document with round-robin source weights 1, 2, 3."""
    mixed = mix_sources(load_documents(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    documents = load_documents(spark, data_dir)
    chunks = pack_documents(
        documents, resolve_tokenizer_path(VOCABULARY), end_id=END_ID
    )
    return with_checksums(chunks).drop("ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed chunk."""
    placement_cols = "doc_tokens", "sequence_id", "offset"
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, *placement_cols, "ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding, by quantized inner product."""
    vectors = load_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), QUANTIZATION_SCALE).alias("embedding")
    )
    return exact_top_k(
        vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), vectors, NEIGHBOURS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 80% Jaccard threshold on four-word shingles."""
    return near_duplicate_components(
        load_documents(spark, data_dir), SimilarityRule(shingle_words=4)
    )


def chat_digests(
    turns: DataFrame,
    part_bytes: int = chat.PART_BYTES,
    max_joined_bytes: int = MAX_JOINED_BYTES,
) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output.

    Each part is rendered and parsed independently. Conversations larger than `max_joined_bytes`
    are also hashed incrementally, so no task holds one entirely in memory.
    """
    aggregations = [
        *(
            F.sum(name).alias(name)
            for name in ("n_turns", "loss_chars", "formatted_chars")
        ),
        F.bool_and("valid").alias("valid"),
        F.max_by("finished", "part").alias("finished"),
    ]

    def hash_conversations(
        df: DataFrame, digest_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        parts = _round_trip_turns(df, part_bytes)
        return digest_fn(
            parts, "conv_id", "part", ["spelling", "loss"], aggregations
        ).select(
            "conv_id",
            "n_turns",
            F.col("spelling").alias("turns_sha256"),
            "loss_chars",
            F.col("loss").alias("loss_sha256"),
            "formatted_chars",
            "valid",
            (F.col("valid") & F.col("finished")).alias("finished"),
        )

    estimated_bytes = F.sum(
        chat.estimate_turn_bytes(F.col("role"), F.col("text"))
    ).alias("size")
    conversation_sizes = turns.groupBy("conv_id").agg(estimated_bytes)
    oversized = ensure_checkpointed(
        conversation_sizes.filter(F.col("size") > max_joined_bytes)
    )
    if oversized.isEmpty():
        return hash_conversations(turns, compute_digests_in_memory)
    small_convs, large_convs = (
        join_lookup(turns, oversized, ["conv_id"], how, nulls_match=True)
        for how in ("left_anti", "left_semi")
    )
    return hash_conversations(small_convs, compute_digests_in_memory).unionByName(
        hash_conversations(large_convs, compute_digests_streaming)
    )


def _round_trip_turns(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Render and re-parse each part into serialized turns (`spelling`), `loss` text and counts."""

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed = F.struct(
        chat.parse_turns(F.col("text")).alias("turns"),
        chat.extract_loss_text(F.col("segments")).alias("loss"),
    )
    rendered = chat.render_conversations(
        chat.format_turns(turns, part_bytes=part_bytes)
    )
    return with_struct_fields(rendered, parsed).select(
        "conv_id",
        "part",
        F.concat_ws("", F.transform("turns", serialize_turn)).alias("spelling"),
        "loss",
        F.size("turns").alias("n_turns"),
        F.length("loss").alias("loss_chars"),
        F.length("text").alias("formatted_chars"),
        "valid",
        "finished",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate removal counts and `kept` flag."""
    return apply_quality_rules(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to 64 shards by id and return each stored row's slot, shard and digest."""
    sharded = assign_shards(
        load_table(spark, data_dir, "documents"), ["doc_id"], SHARDS
    )
    stored = write_shards(sharded, scratch_folder(spark, "shards"))
    return stored.select(
        "doc_id", "slot", "shard", F.sha2("text", 256).alias("text_sha256")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and digests."""

    def summarize(words: Column) -> Column:
        digest = F.sha2(F.concat_ws(" ", words), 256)
        original_count = F.size(words) + F.col("n_removed")
        return F.struct(original_count.alias("n_words"), digest.alias("kept_sha256"))

    documents = load_documents(spark, data_dir).select("doc_id", "text")
    deduplicated = with_struct_fields(
        remove_repeated_passages(documents), let(split_words(F.col("text")), summarize)
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", "kept_sha256")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied rule and verdict. Unmatched pages are allowed."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, create_rules_df(spark, URL_RULES)).drop("url")
