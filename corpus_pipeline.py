"""From a corpus folder to packed training sequences: filter, deduplicate, decontaminate, redact and pack.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///pieces

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns, regardless of their names. No stage
truncates long texts, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.corpus import (
    materialize_final_stage,
    read_table,
    apply_document_transform,
)
from tillflow.llm.decontamination import find_contamination
from tillflow.llm.line_quality import fit_line_quality, score_quality
from tillflow.llm.near_duplicates import drop_near_duplicates
from tillflow.llm.packing import pack_documents
from tillflow.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    QUALITY_HOLDOUT,
    SEQUENCE_TOKENS,
)
from tillflow.llm.secret_scan import find_secrets, redact_secrets
from tillflow.llm.tokenization import SharedTokenizer, tokenizer_path

# Smaller than the default because the workers still hold memory from earlier stages.
WORD_CACHE_SIZE = 1 << 18


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line quality classifier, which scores every line. Keep all if there are no labels.

    Null text is scored as empty, a score of exactly 0.5 passes, and duplicate rows are kept or dropped together.
    """
    model = fit_line_quality(
        docs,
        QUALITY_HOLDOUT.training_labels(read_table(spark, sf_dir, "labels"), "quality"),
    )
    return apply_document_transform(
        docs, lambda df: score_quality(df, model).filter("predicted = 1")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on full text, keeping the smallest id per near-duplicate group and one copy of each duplicate row.

    Rows with null or blank text, or with a null id, are never treated as near duplicates.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage anywhere in their text.

    Null and blank texts never match, and duplicate rows are kept or dropped together.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return apply_document_transform(
        docs, lambda df: find_contamination(df, benchmark).filter("NOT contaminated")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the text with a placeholder and update ``n_chars``.

    Rows without secrets, including those with null text, are unchanged. Every copy of a duplicate row is redacted.
    """

    def apply_redaction(df: DataFrame) -> DataFrame:
        redacted_df = redact_secrets(find_secrets(df))
        return redacted_df.withColumn(
            "n_chars",
            F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars")),
        )

    return apply_document_transform(docs, apply_redaction, changing=("text", "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, returning each document piece with its token ids.

    Null text yields only the end token, long texts span multiple sequences, and duplicate rows are packed separately.
    """
    tokenizer = SharedTokenizer.load(
        spark, tokenizer_path(PACKING_TOKENIZER), remembered_words=WORD_CACHE_SIZE
    )
    pieces = pack_documents(docs, tokenizer, PACKING_END_ID, SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = materialize_final_stage(
            spark, partial(stage_fn, spark, docs, sf_dir), stage_name
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(), args.corpus
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
