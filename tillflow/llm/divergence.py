"""Measure the divergence between the term distributions of each language's sources, and find their distinctive terms.

The divergence between two sources is a sum over the whole vocabulary, but term counts are sparse. Each pair
therefore starts from a baseline that assumes all counts are zero, which is then corrected

- for each source's terms, assuming the other source lacks them, which needs only a histogram of term counts, and
- for the terms that both sources share, in a single pass over the inverted index.

The cost scales with the existing postings; no dense term-by-source matrix is built.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.corpus import materialize_final_stage, stage
from tillflow.llm.postings import IndexingConfig, origin, build_term_index
from tillflow.llm.workers import map_batches, run_bounds, runs, spans_to_indexes
from tillflow.operators.skew import broadcast_if_small

FIXED_POINT_SCALE = 1_000_000_000

_GROUP_COLUMNS = ["lang", "source"]
_PAIR_BATCH_SIZE = 1 << 18


def source_divergence(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    indexing: IndexingConfig = IndexingConfig(),
) -> DataFrame:
    """Return two rankings per ``lang`` and ``source``, with columns ``part``, ``item``, ``value`` and ``rank``.

    A language's vocabulary is its terms that occur in at least ``min_documents`` documents; see ``build_term_index``
    for tokenization. Each term gets a ``smoothed_probability`` per source and per language. Probabilities p and q are
    compared with Pearson's chi-square term, ``floor((p - q)^2 / q)``. All calculations use exact integer arithmetic.

    - Part ``pair`` ranks the language's other sources. The value is the chi-square divergence of this source (p)
      from the other (q), summed over the vocabulary; it is 0 for an empty vocabulary.
    - Part ``term`` ranks the ``top_terms`` most overrepresented terms present in the source (p) versus its language (q).

    Ranks start at 1 in descending order of value, with ties broken by the items' UTF-8 order. A null text, language or
    source is treated as empty, and sources without terms still get ``pair`` rows. Texts are never truncated, duplicate
    rows count as separate documents, other columns are ignored, and empty input gives empty output.
    """

    def build_rankings() -> DataFrame:
        index_df = build_term_index(docs, min_documents, indexing).withColumnRenamed(
            "count", "lang_count"
        )
        index_df = stage(
            index_df.withColumn("term_id", F.monotonically_increasing_id()), "terms"
        )
        postings_df = index_df.select("*", F.size("postings").alias("sources")).select(
            "*", F.inline("postings")
        )
        histogram_df = stage(
            postings_df.groupBy(*_GROUP_COLUMNS, "count").agg(
                F.count("*").alias("terms")
            ),
            "histogram",
        )
        groups_df = broadcast_if_small(
            stage(_build_source_groups(docs, index_df, histogram_df), "sources")
        )

        probs_df = _with_probabilities(postings_df, groups_df)
        corrections_df = _one_sided_corrections(
            _with_probabilities(histogram_df, groups_df), groups_df
        ).union(_shared_term_corrections(probs_df))
        top_terms_df = _rank_items(
            _find_overrepresented_terms(probs_df), "term"
        ).filter(F.col("rank") <= top_terms)
        return _rank_items(
            _compute_pair_divergences(groups_df, corrections_df), "pair"
        ).union(top_terms_df)

    return materialize_final_stage(docs.sparkSession, build_rankings, "divergence")


def smoothed_probability(count: Column, total: Column) -> Column:
    """Return ``1 + floor(FIXED_POINT_SCALE * (count + 1) / total)``; ``total`` sums ``count + 1`` over the vocabulary."""
    long_result, decimal_result = (
        _integer_divide((count + 1).cast(dtype) * FIXED_POINT_SCALE, total)
        for dtype in ("long", "decimal(20,0)")
    )
    return 1 + F.when(
        count < (1 << 63) // FIXED_POINT_SCALE - 1, long_result
    ).otherwise(decimal_result)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _chi_square_term(p: str, q: str) -> Column:
    return _integer_divide((F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(q))


def _build_source_groups(
    docs: DataFrame, index_df: DataFrame, histogram_df: DataFrame
) -> DataFrame:
    """Return one row per language and source with a ``group`` id, totals and the unseen-term probability ``absent``."""
    sources_df = docs.select(*map(origin, _GROUP_COLUMNS), F.lit(0).alias("tokens"))
    token_counts_df = sources_df.union(
        histogram_df.select(*_GROUP_COLUMNS, F.col("count") * F.col("terms"))
    )
    source_totals_df = token_counts_df.groupBy(*_GROUP_COLUMNS).agg(
        F.sum("tokens").alias("tokens")
    )
    lang_totals_df = index_df.groupBy("lang").agg(
        F.count("*").alias("vocabulary"),
        F.sum(F.col("lang_count") + 1).alias("lang_total"),
    )
    total = F.col("tokens") + F.col("vocabulary")
    return source_totals_df.join(lang_totals_df, "lang", "left").withColumns(
        {
            "group": F.monotonically_increasing_id(),
            "total": total,
            "absent": smoothed_probability(F.lit(0), total),
        }
    )


def _with_probabilities(counts_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    return counts_df.join(groups_df, _GROUP_COLUMNS).withColumn(
        "share", smoothed_probability(F.col("count"), F.col("total"))
    )


def _join_other_sources(df: DataFrame, groups_df: DataFrame) -> DataFrame:
    other_sources_df = groups_df.select("lang", "group", "source", "absent").toDF(
        "lang", "other", "item", "other_absent"
    )
    return df.join(other_sources_df, "lang").filter("group != other")


def _one_sided_corrections(histogram_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Compute corrections for each source's terms, in both pair directions, assuming the other source lacks them."""

    def build_correction(group_col: str, other_col: str, delta: Column) -> Column:
        return F.struct(
            F.col(group_col).alias("group"),
            F.col(other_col).alias("other"),
            (delta * F.col("terms")).alias("by"),
        )

    forward_delta = _chi_square_term("share", "other_absent") - _chi_square_term(
        "absent", "other_absent"
    )
    reverse_delta = _chi_square_term("other_absent", "share") - _chi_square_term(
        "other_absent", "absent"
    )
    corrections = F.array(
        build_correction("group", "other", forward_delta),
        build_correction("other", "group", reverse_delta),
    )
    return _join_other_sources(histogram_df, groups_df).select(F.inline(corrections))


def _shared_term_corrections(probs_df: DataFrame) -> DataFrame:
    """Compute the remaining corrections for terms present in both sources, pre-aggregated by pair within each task."""

    def compute_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in runs(batches, "term_id"):
            yield from _compute_pair_corrections(
                *(column.to_numpy() for column in batch.columns)
            )

    shared_terms_df = probs_df.filter("sources > 1").select(
        "term_id", "group", "share", "absent"
    )
    partitioned_df = shared_terms_df.repartition("term_id").sortWithinPartitions(
        "term_id"
    )
    return map_batches(
        partitioned_df, compute_corrections, "group long, other long, by long"
    )


def _compute_pair_corrections(
    term_ids: np.ndarray,
    group_ids: np.ndarray,
    probs: np.ndarray,
    absent_probs: np.ndarray,
) -> Iterator[dict]:
    def chi_square(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    bounds, (unique_groups, codes) = run_bounds(term_ids), np.unique(
        group_ids, return_inverse=True
    )
    sizes = np.diff(bounds)
    run_starts = np.repeat(bounds[:-1], sizes)
    fanout = np.repeat(sizes, sizes)
    batch_bounds = run_bounds(np.cumsum(fanout) // _PAIR_BATCH_SIZE)
    for indexes in map(np.arange, batch_bounds[:-1], batch_bounds[1:]):
        left = np.repeat(indexes, fanout[indexes])
        right = spans_to_indexes(run_starts[indexes], fanout[indexes])
        p, q, p_absent, q_absent = (
            probs[left],
            probs[right],
            absent_probs[left],
            absent_probs[right],
        )
        delta = (
            chi_square(p, q)
            - chi_square(p, q_absent)
            - chi_square(p_absent, q)
            + chi_square(p_absent, q_absent)
        )
        corrections = pa.table(
            {"pair": codes[left] * len(unique_groups) + codes[right], "by": delta}
        )
        sums = corrections.group_by("pair", use_threads=False).aggregate(
            [("by", "sum")]
        )
        left, right = np.divmod(sums["pair"].to_numpy(), len(unique_groups))
        is_distinct = left != right
        yield {
            "group": unique_groups[left[is_distinct]],
            "other": unique_groups[right[is_distinct]],
            "by": sums["by_sum"].to_numpy()[is_distinct],
        }


def _compute_pair_divergences(
    groups_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    totals_df = corrections_df.groupBy("group", "other").agg(F.sum("by").alias("by"))
    divergence = F.col("vocabulary") * _chi_square_term(
        "absent", "other_absent"
    ) + F.coalesce("by", F.lit(0))
    pairs_df = _join_other_sources(groups_df, groups_df).join(
        totals_df, ["group", "other"], "left"
    )
    return pairs_df.select(
        *_GROUP_COLUMNS, "item", F.coalesce(divergence, F.lit(0)).alias("value")
    )


def _find_overrepresented_terms(probs_df: DataFrame) -> DataFrame:
    comparison_df = probs_df.withColumn(
        "lang_share", smoothed_probability(F.col("lang_count"), F.col("lang_total"))
    )
    score = _chi_square_term("share", "lang_share").alias("value")
    return comparison_df.filter("share > lang_share").select(
        *_GROUP_COLUMNS, F.col("term").alias("item"), score
    )


def _rank_items(scores_df: DataFrame, part: str) -> DataFrame:
    """Rank items per language and source. Filtering on ``rank`` lets Spark take each partition's top rows before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(F.desc("value"), "item")
    )
    return scores_df.select(
        *_GROUP_COLUMNS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
