"""Find near-duplicate documents using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one segment
differs in at most one bit. That segment's two values are either equal or become equal when the differing
bit is replaced by a wildcard. An equi-join on these variants therefore finds every matching pair.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline_outer,
    lit,
    posexplode,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    translate,
    when,
    xxhash64,
)

from stayframe.llm.documents import (
    DOC_KEY_COLUMNS,
    WHITESPACE_TOKEN_PATTERN,
    corpus_sort_key,
    doc_key_columns,
    join_decisions,
)
from stayframe.llm.groups import (
    split_buckets_into_blocks,
    merge_connected_nodes,
    with_group_min_and_count,
)
from stayframe.workspace import materialize_as_table

FINGERPRINT_BITS = 64
# Approximate number of fingerprints per block. Each row in the verification step compares two blocks.
BLOCK_SIZE = 512


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's SimHash `fingerprint`: the bits set in more than half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. Null, empty and blank texts have fingerprint 0.
    """
    words = regexp_extract_all(
        translate("text", ascii_uppercase, ascii_lowercase),
        lit(WHITESPACE_TOKEN_PATTERN),
        0,
    )
    n_shingles = greatest(size("words") - shingle_words + 1, lit(1))
    word_columns = [f"word_{position}" for position in range(shingle_words)]
    shifted_words = (
        F.slice("words", shift + 1, n_shingles).alias(name)
        for shift, name in enumerate(word_columns)
    )
    shingles = docs.select(*doc_key_columns(), words.alias("words")).select(
        *DOC_KEY_COLUMNS, inline_outer(arrays_zip(*shifted_words))
    )
    shingle_hash = when(
        col(word_columns[0]).isNotNull(), xxhash64(concat_ws(" ", *word_columns))
    ).otherwise(0)

    def compute_majority_bit(bit: int) -> Column:
        votes = F.sum(shiftrightunsigned("hash", bit).bitwiseAND(1))
        return shiftleft((2 * votes > count("*")).cast("bigint"), bit)

    fingerprint = reduce(
        lambda acc, x: acc.bitwiseOR(x),
        map(compute_majority_bit, range(FINGERPRINT_BITS)),
    )
    return (
        shingles.select(*DOC_KEY_COLUMNS, shingle_hash.alias("hash"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(fingerprint.alias("fingerprint"))
    )


def find_similar_fingerprint_pairs(
    doc_fingerprints: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return every pair (`node`, `other`) of distinct fingerprints within Hamming distance `max_distance`.

    A pair may appear more than once. Variants are generated from each segment's distinct values, so a join
    key has at most one row on either side, no matter how many documents are similar. Fingerprints with
    matching segment values are then verified in block pairs distributed across the cluster.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"A distance between fingerprints is from 0 to {FINGERPRINT_BITS - 1} bits."
        )
    n_segments = max_distance // 2 + 1
    segments = [
        range(*bounds)
        for bounds in pairwise(
            FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1)
        )
    ]
    masks = (
        shiftleft(
            shiftrightunsigned(lit(-1).cast("bigint"), FINGERPRINT_BITS - len(s)),
            s.start,
        )
        for s in segments
    )
    segment_values = posexplode(
        array(*(col("node").bitwiseAND(mask) for mask in masks))
    ).alias("segment", "value")
    bucket_members = (
        doc_fingerprints.select(col("fingerprint").alias("node"))
        .distinct()
        .select("node", segment_values)
    )
    blocks = materialize_as_table(
        split_buckets_into_blocks(
            bucket_members, ["segment", "value"], lit(1 / BLOCK_SIZE)
        )
    )

    exact_matches = (
        blocks.where("n_blocks > 1 OR size(nodes) > 1")
        .select("segment", "value", "value")
        .distinct()
    )
    value_pairs = _find_single_bit_neighbours(
        blocks.select("segment", "value").distinct(), segments
    ).union(exact_matches)
    other_blocks = blocks.selectExpr(
        "segment", "value AS other_value", "block AS other_block", "nodes AS others"
    )
    block_pairs = (
        materialize_as_table(value_pairs)
        .join(blocks, ["segment", "value"])
        .join(other_blocks, ["segment", "other_value"])
        .where("value != other_value OR block <= other_block")
        .repartition("value", "block", "other_value", "other_block")
    )
    neighbours = F.filter(
        "others",
        lambda other: bit_count(other.bitwiseXOR(col("node"))).between(1, max_distance),
    )
    node_block_pairs = block_pairs.select(explode("nodes").alias("node"), "others")
    return node_block_pairs.select("node", explode(neighbours).alias("other"))


def _find_single_bit_neighbours(
    segment_values: DataFrame, segments: list[range]
) -> DataFrame:
    """Return pairs of segment values that differ only at the wildcard bit: 0 in `value` and 1 in `other_value`."""
    wildcards = array(*(lit(list(segment)) for segment in segments))[col("segment")]
    wildcard_mask = expr("shiftleft(1L, wildcard)")
    variants = segment_values.withColumn("wildcard", explode(wildcards)).withColumn(
        "variant", col("value").bitwiseOR(wildcard_mask)
    )
    # Force a sort-merge join: the planner ignores the explode's fan-out and would broadcast far more than it estimates.
    unset_variants = variants.where("value != variant").drop("value").hint("merge")
    set_variants = variants.where("value = variant").drop("value")
    pairs = unset_variants.join(
        set_variants, ["variant", "wildcard", "segment"]
    ).withColumnRenamed("variant", "other_value")
    return pairs.select(
        "segment",
        col("other_value").bitwiseXOR(wildcard_mask).alias("value"),
        "other_value",
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one row per document: `doc_id`, `digest`, `fingerprint`, `component_id`, `component_size` and `is_first`.

    Groups are the connected components of similar fingerprints, identified by their smallest doc_id.
    `is_first` is true for exactly one document per component. Texts without words form one component with
    fingerprint 0. Duplicate rows count as one document, null ids sort last, other columns are ignored,
    and empty input returns an empty result.
    """
    doc_fingerprints = materialize_as_table(fingerprints(docs, shingle_words))
    components = merge_connected_nodes(
        doc_fingerprints.withColumn("node", col("fingerprint")),
        find_similar_fingerprint_pairs(doc_fingerprints, max_distance),
    )
    return with_group_min_and_count(components, corpus_sort_key()).select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        col("n_items").alias("component_size"),
        (col("first") == corpus_sort_key()).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate `docs`, keeping one unchanged row for the first document of each `find_near_duplicate_groups` component."""
    first_doc_keys = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .where("is_first")
        .select(*DOC_KEY_COLUMNS)
    )
    return join_decisions(docs, first_doc_keys, "left_semi", once=True).select("row.*")
