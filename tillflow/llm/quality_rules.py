"""Filter documents by text statistics, using thresholds learned per language and source.

Uses only built-in Spark expressions. Texts are read once; all later steps operate on their statistics.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.corpus import document_key, index_range, bind_once, text
from tillflow.operators.skew import lookup_join
from tillflow.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SKETCH_ACCURACY = 0.01

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SKETCH_GAMMA = (1 + SKETCH_ACCURACY) / (1 - SKETCH_ACCURACY)
_MIN_SKETCH_VALUE = 1e-4


@dataclass(frozen=True)
class QualityRule:
    """Outlier rule that bounds a metric to ``reach`` interquartile ranges (IQRs) beyond its group's quartiles.

    ``lower`` and ``upper`` select which bounds apply. ``least_spread`` is a floor on the IQR: most texts have no
    symbols at all, and a single symbol should not make a text an outlier.
    """

    name: str
    metric: str
    lower: bool
    upper: bool
    least_spread: float
    reach: float = 3.0


RULES = (
    QualityRule(
        "word_length", "word_chars / n_words", lower=True, upper=True, least_spread=0.4
    ),
    QualityRule(
        "symbols", "n_symbols / n_words", lower=False, upper=True, least_spread=0.03
    ),
    QualityRule(
        "duplicate_lines",
        "n_dup_lines / n_lines",
        lower=False,
        upper=True,
        least_spread=0.15,
    ),
    QualityRule("length", "ln(n_words)", lower=True, upper=False, least_spread=0.5),
)


def text_statistics() -> Column:
    """Return a struct of counts over the full text, with words split on ASCII whitespace.

    The fields are ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``, the characters in
    ``#*$%&|<>``; ``n_lines``, the non-blank lines; ``n_dup_lines``, the non-blank lines that duplicate an earlier
    one; and ``n_repeat_words``, the words covered by a repeated 5-gram. All are 0 for null or blank text.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text(), F.lit(_SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text(), F.lit(f"[^{_WHITESPACE_CHARS}]+"), 0)
    all_lines = F.filter(
        F.split(text(), "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return bind_once(
        all_words,
        lambda words: bind_once(all_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    starts = index_range(F.size(words) - (REPEAT_WINDOW - 1))
    all_ngrams = F.transform(
        starts,
        lambda start: F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " "),
    )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (F.get(sorted_entries, i - 1).window == entry.window) | (
                F.get(sorted_entries, i + 1).window == entry.window
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            bind_once(
                bind_once(F.sort_array(entries), find_duplicate_starts),
                count_covered_words,
            )
        )

    return bind_once(all_ngrams, count_from_ngrams)


def build_quantile_sketches(
    statistics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a DDSketch of each rule's metric per language and source, as rows of ``bucket`` and ``count``.

    Buckets are logarithmic, so quantiles have a relative error of at most ``SKETCH_ACCURACY`` and a sketch has at
    most a few hundred rows. Sketches from different tables or groups can be merged by summing counts per bucket.
    """
    buckets = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            _sketch_bucket(F.expr(rule.metric)).alias("bucket"),
        )
        for rule in rules
    ]
    buckets_df = statistics.select("lang", "source", F.inline(F.array(*buckets)))
    return buckets_df.groupBy("lang", "source", "rule", "bucket").count()


def _sketch_bucket(value: Column) -> Column:
    return F.ceil(
        F.log(F.greatest(value, F.lit(_MIN_SKETCH_VALUE))) / math.log(_SKETCH_GAMMA)
    ).cast("int")


def _compute_rule_bounds(
    sketches: DataFrame, group_cols: list[str], rules: Sequence[QualityRule]
) -> DataFrame:
    """Return each group's document count (``documents``) and the ``low`` and ``high`` bounds of each rule."""
    merged_df = sketches.groupBy(*group_cols, "rule", "bucket").agg(
        F.sum("count").alias("count")
    )
    sketch_window = Window.partitionBy(*group_cols, "rule")
    cumulative_df = merged_df.withColumns(
        {
            "rank": F.sum("count").over(sketch_window.orderBy("bucket")),
            "total": F.sum("count").over(sketch_window),
        }
    )

    def estimate_quantile(rule: QualityRule, probability: float) -> Column:
        at_or_above = (F.col("rule") == rule.name) & (
            F.col("rank") >= probability * F.col("total")
        )
        return (
            2
            * F.pow(F.lit(_SKETCH_GAMMA), F.min(F.when(at_or_above, F.col("bucket"))))
            / (_SKETCH_GAMMA + 1)
        )

    def compute_iqr_bounds(rule: QualityRule) -> Column:
        q1 = estimate_quantile(rule, 0.25)
        q3 = estimate_quantile(rule, 0.75)
        margin = rule.reach * F.greatest(q3 - q1, F.lit(rule.least_spread))
        low = F.when(F.lit(rule.lower), q1 - margin)
        high = F.when(F.lit(rule.upper), q3 + margin)
        return F.struct(low.alias("low"), high.alias("high")).alias(rule.name)

    return cumulative_df.groupBy(*group_cols).agg(
        F.max("total").alias("documents"),
        F.struct(*map(compute_iqr_bounds, rules)).alias("limits"),
    )


def _null_safe_join_key(*cols: str) -> Column:
    """Build a non-null join key that distinguishes null from every other value."""
    return F.to_json(F.array(*cols))


def evaluate_document_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_documents: int = 50
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the ``text_statistics`` and the quality results for each input row.

    ``base_failed`` flags texts with fewer than 10 words (including null and empty texts) or with over 20% of their
    words in repeated passages. The remaining documents determine the bounds for their language and source, with null
    treated as its own group. A group with fewer than ``min_documents`` falls back to its language's bounds, and a
    language that small falls back to the corpus bounds. ``failed_rules`` lists the violated rules; bounds are
    inclusive. ``kept`` is true if all checks passed. ``key`` identifies the row for ``filter_documents``.
    """
    origin_cols = [F.col(name).cast("string") for name in ("lang", "source")]
    metrics_df = docs.select(
        "doc_id",
        *origin_cols,
        document_key().alias("key"),
        F.inline(F.array(text_statistics())),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    statistics = materialize(
        metrics_df.withColumn("base_failed", base_failed), "text-statistics"
    )
    sketches = materialize(
        build_quantile_sketches(statistics.filter(~F.col("base_failed")), rules),
        "sketches",
    )

    has_enough_docs = F.col("documents") >= min_documents
    with_bounds_df = statistics.withColumn(
        "limits", _compute_rule_bounds(sketches, [], rules).select("limits").scalar()
    )
    for group_cols in (["lang"], ["lang", "source"]):
        group_bounds = (
            _compute_rule_bounds(sketches, group_cols, rules)
            .filter(has_enough_docs)
            .select(
                _null_safe_join_key(*group_cols).alias("group"),
                F.col("limits").alias("own"),
            )
        )
        joined_df = lookup_join(
            with_bounds_df.withColumn("group", _null_safe_join_key(*group_cols)),
            materialize(group_bounds, "limits"),
            "group",
            "left",
        )
        with_bounds_df = joined_df.withColumn(
            "limits", F.coalesce("own", "limits")
        ).drop("group", "own")

    def check_rule(rule: QualityRule) -> Column:
        value = F.expr(rule.metric)
        bounds = F.col("limits")[rule.name]
        return F.when((value < bounds.low) | (value > bounds.high), rule.name)

    violations = F.when(F.col("base_failed"), F.array()).otherwise(
        F.array_compact(F.array(*map(check_rule, rules)))
    )
    quality_df = with_bounds_df.withColumn("failed_rules", violations).drop("limits")
    return quality_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def filter_documents(docs: DataFrame, quality_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_document_quality`` marked as ``kept``, unchanged."""
    quality_join_key = F.struct(
        F.col("key"), _null_safe_join_key("lang", "source").alias("group")
    )
    passed_df = quality_df.filter("kept").select(quality_join_key.alias("kept_row"))
    origin_cols = [docs[name].cast("string") for name in ("lang", "source")]
    doc_join_key = F.struct(
        document_key().alias("key"), _null_safe_join_key(*origin_cols).alias("group")
    )
    return docs.join(passed_df, doc_join_key == passed_df["kept_row"], "left_semi")
