"""Queries that apply each operator to a corpus directory. Every query takes ``(spark, data_dir)``."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.alignment import align_tokens, with_link_support
from tillflow.llm.corpus import read_table, text_bytes
from tillflow.llm.decontamination import find_contamination
from tillflow.llm.divergence import source_divergence
from tillflow.llm.licenses import find_licenses
from tillflow.llm.line_quality import fit_line_quality, score_quality
from tillflow.llm.near_duplicates import near_duplicate_groups
from tillflow.llm.packing import pack_documents
from tillflow.llm.quality_rules import evaluate_document_quality
from tillflow.llm.repeats import remove_duplicate_substrings
from tillflow.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from tillflow.llm.sharding import assign_shards
from tillflow.llm.token_bytes import ByteTokenizer
from tillflow.llm.token_files import read_token_files, write_token_files
from tillflow.llm.tokenization import SharedTokenizer, tokenizer_path
from tillflow.llm.toxicity import fit_toxicity, score_toxicity
from tillflow.llm.training import Holdout
from tillflow.sources.scratch import create_scratch_folder

STORAGE_TOKENIZER = "word_bpe_49k.json"
STORAGE_END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
SHARDS = 40
TOXICITY_HOLDOUT = Holdout(folds=5, remainder=0)
QUALITY_HOLDOUT = Holdout(folds=3, remainder=1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` fold (one of five)."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs,
        TOXICITY_HOLDOUT.training_labels(
            read_table(spark, data_dir, "labels"), "toxic"
        ),
    )
    held_out = TOXICITY_HOLDOUT.is_held_out().alias("held_out")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` fold (one of three)."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_line_quality(
        docs,
        QUALITY_HOLDOUT.training_labels(
            read_table(spark, data_dir, "labels"), "quality"
        ),
    )
    held_out = QUALITY_HOLDOUT.is_held_out().alias("held_out")
    n_bad_lines = F.size("bad_lines").alias("n_bad_lines")
    return score_quality(docs, model).select(
        "doc_id", held_out, "score", "predicted", "good_share", n_bad_lines
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains the document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in 400-byte substrings duplicated in the corpus, and a digest of the rest."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words matching benchmark passages, and a digest of the matched item IDs."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    path = create_scratch_folder(spark, "tokens")
    tokenizer = SharedTokenizer.load(spark, tokenizer_path(STORAGE_TOKENIZER))
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer, STORAGE_END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether they are within the bounds for its language and source."""
    quality_df = evaluate_document_quality(read_table(spark, data_dir, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest for the base rules.

    A base rule's span covers the whole match, so the span of an assignment starts at the variable name.
    """
    rules = (*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES)

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("secrets", lambda span: span.rule < len(BASE_RULES))
    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in BASE_RULES),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment's position and token ID checksum."""
    tokenizer = SharedTokenizer.load(spark, tokenizer_path(PACKING_TOKENIZER))
    segments = pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer,
        PACKING_END_ID,
        SEQUENCE_TOKENS,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards, balanced by size in bytes."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions, the labels of all matches, and the fraction they cover."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    mentions = F.filter("licenses", lambda match: match.kind == "mention")
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["first_word"]).alias("first_word"),
        F.array_max(mentions["first_word"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.col("license_share").alias("score"),
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and source, return the divergence from each other source and the 200 most overrepresented terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how frequent the links are corpus-wide."""
    tokenizer_a, tokenizer_b = (
        ByteTokenizer.load(spark, tokenizer_path(name)) for name in ALIGNED_TOKENIZERS
    )
    summary_cols = "doc_id", "n_a", "n_b", "n_groups", "n_links"
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    aligned_df = align_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_a, tokenizer_b
    ).select(*summary_cols, "links", digest)
    return with_link_support(aligned_df).select(
        *summary_cols, "n_best", "count_sum", "groups_sha256"
    )
