"""Group near-duplicate documents with b-bit MinHash.

1. Reduce each text to LSH band keys and a 64-byte signature, and deduplicate texts with identical shingle sets.
2. Compare signatures by popcount within each band bucket, and cluster those that may be similar. A bucket that is
   too large for one task and is not well connected by its estimates is passed on whole as a candidate cluster.
3. Only then fetch the texts, once per cluster, and verify links on their full shingle sets. For a large cluster
   that is not one dense set of near duplicates, the exact ``prefix_filter`` selects the remaining comparisons.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillflow.llm.corpus import (
    materialize_final_stage,
    stage,
    text_bytes,
    unique_column_name,
)
from tillflow.llm.linking import connected_components, link_all, link_groups
from tillflow.llm.minhash import (
    MinHashLinker,
    ExactJaccardLinker,
    MinHash,
    hash_shingles,
)
from tillflow.llm.prefix_filter import find_candidate_groups
from tillflow.llm.workers import with_arrow_columns
from tillflow.operators.skew import broadcast_if_small

_SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, bands array<long>"
_SHINGLES_PER_DOCUMENT = 1_000


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    scheme: MinHash = MinHash(),
    block_documents: int = 2_048,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each text is represented by its set of ``width``-word shingles; a shorter text is a single shingle. Two documents
    are linked if their Jaccard similarity is at least ``percent``. ``component_id`` is the smallest id in the
    connected component, and the document with that id is ``kept``. Every link is verified exactly; see ``MinHash``
    for the false negative rate. Each task compares about ``block_documents`` documents at a time, or fewer if they
    are long.

    Texts with no words are never linked. Neither are rows with a null id, which are kept with a null component.
    Rows that share an id are treated as one document with the links of all its texts.
    """

    def assign_components() -> DataFrame:
        sketches = stage(_compute_sketches(docs, width, scheme), "sketches")
        components = _find_duplicate_components(
            docs, sketches, percent, width, scheme, block_documents
        )
        return sketches.join(components, "id", "left").select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
            F.col("component").isNull().alias("kept"),
        )

    return materialize_final_stage(
        docs.sparkSession, assign_components, "near-duplicates"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups`` with all their columns, deduplicating repeated rows.

    Only rows with duplicate ids are compared by text. The other rows avoid a shuffle as long as the excluded ids are
    few enough to broadcast.
    """
    id_col = unique_column_name(docs, "own_id")
    ids = (
        near_duplicate_groups(docs, **options)
        .groupBy(F.col("doc_id").alias(id_col), "kept")
        .count()
    )
    excluded = stage(ids.filter("NOT kept OR count > 1"), "exceptions")
    join_cond = docs.doc_id.eqNullSafe(F.col(id_col))
    unique = docs.join(
        broadcast_if_small(excluded.select(id_col)), join_cond, "left_anti"
    )
    dup_ids = excluded.filter("kept").select(id_col)
    if dup_ids.isEmpty():
        return unique
    return unique.union(
        docs.join(broadcast_if_small(dup_ids), join_cond, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _compute_sketches(docs: DataFrame, width: int, scheme: MinHash) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> dict:
        shingle_counts = []
        digests = []
        minima = np.empty((len(texts), scheme.hashes), np.uint32)
        for index, text in enumerate(texts):
            shingles = hash_shingles(text.as_py(), width)
            shingle_counts.append(len(shingles))
            digests.append(xxh3_128_digest(shingles))
            minima[index] = scheme.minima(shingles)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * scheme.bands
        return {
            "n_shingles": shingle_counts,
            "digest": digests,
            "signature": [
                signature.tobytes() for signature in scheme.signatures(minima)
            ],
            "bands": pa.ListArray.from_arrays(
                offsets, scheme.band_keys(minima).ravel()
            ),
        }

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    return with_arrow_columns(texts, sketch_texts, _SKETCH_SCHEMA, text_bytes()).drop(
        "text"
    )


def _find_duplicate_components(
    docs: DataFrame,
    sketches: DataFrame,
    percent: int,
    width: int,
    scheme: MinHash,
    block_documents: int,
) -> DataFrame:
    valid_sketches = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    first_sketch = F.min(F.struct("id", "n_shingles", "signature", "bands")).alias(
        "first"
    )
    distinct_sets = valid_sketches.groupBy("digest").agg(
        first_sketch, F.count("*").alias("copies")
    )
    distinct_sets = stage(
        distinct_sets.select("digest", "copies", "first.*"), "distinct-sets"
    )
    canonical_ids = distinct_sets.filter("copies > 1").select(
        "digest", F.col("id").alias("root")
    )
    duplicate_links = (
        valid_sketches.select("digest", "id")
        .join(canonical_ids, "digest")
        .select("id", "root")
    )

    buckets = distinct_sets.select(
        F.explode("bands").alias("group"), "id", F.lit(1).alias("weight")
    )
    signatures = distinct_sets.select("id", F.col("signature").alias("payload"))
    minhash_linker = partial(MinHashLinker, scheme=scheme, percent=percent)
    clusters = connected_components(
        link_groups(buckets, signatures, minhash_linker, block_documents, link_all)
    )

    with_roots = clusters.select(
        F.explode(F.array("id", "component")), "component"
    ).toDF("id", "group")
    weights = distinct_sets.select(
        "id", (F.col("n_shingles") + _SHINGLES_PER_DOCUMENT).alias("weight")
    )
    members = stage(with_roots.dropDuplicates(["id"]).join(weights, "id"), "clusters")
    all_texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), text_bytes().alias("payload")
    )
    texts = stage(
        all_texts.join(members, "id", "left_semi").distinct(), "candidate-texts"
    )
    linker = partial(ExactJaccardLinker, width=width, percent=percent)
    verify = partial(
        link_groups,
        payloads=texts,
        linker=linker,
        block_weight=block_documents * _SHINGLES_PER_DOCUMENT,
    )

    def verify_with_prefix_filter(scattered: DataFrame) -> DataFrame:
        return verify(
            stage(
                find_candidate_groups(scattered, texts, width, percent).join(
                    weights, "id"
                ),
                "linkable",
            )
        )

    return connected_components(
        verify(members, link_scattered=verify_with_prefix_filter).union(duplicate_links)
    )
