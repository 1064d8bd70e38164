"""Near-duplicate detection with Order MinHash, verified by banded alignment.

1. Sketch each text once, and collapse documents with identical word sequences into one node.
2. Group nodes that share a sketch into a bucket, and align each with the bucket's first node only. If all of them
   match it, the whole bucket belongs to one duplicate class, regardless of its size.
3. Resolve the remaining buckets exactly with prefix filtering, without enumerating their pairs. Similar texts must
   share one of their rarest shingles, early enough in frequency order to still reach the required overlap. This prunes
   texts that only share a passage. Nodes containing each such shingle are aligned with the most central of them, and
   then with those in other classes.

Classes are the connected components of the verified edges. No bucket is capped, sampled or collected into one task.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.functions.columns import as_column
from epitally.llm.corpus import read_repartitioned, row_key, unique_column_name
from epitally.llm.features import map_texts
from epitally.llm.link_classes import merge_components, canonicalize_edges
from epitally.llm.order_minhash import (
    OrderMinHash,
    with_occurrence_numbers,
    word_hashes,
)
from epitally.llm.sieve import BloomFilter
from epitally.operators.joins import skew_aware_lookup_join
from epitally.session import parallelism
from epitally.storage import materialize
from epitally.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_METHOD = OrderMinHash()


def _compute_sketches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each row's ``key``, a unique ``row`` id, the ``digest`` of its words, and its LSH ``buckets``."""

    def sketch_text(text: str) -> tuple[bytes, np.ndarray]:
        words = word_hashes(text)
        return hashlib.blake2b(words, digest_size=16).digest(), method.sketch(
            method.shingles(words)
        )

    sketches = texts.select(
        "key",
        map_texts(sketch_text, "digest binary, buckets array<bigint>", "text").alias(
            "sketch"
        ),
    )
    return sketches.select("key", "sketch.*").withColumn(
        "row", F.monotonically_increasing_id()
    )


def _prefiltered_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, using a Bloom filter to drop most unmatched ``rows`` before the shuffle.

    ``lookup`` is materialized first because Spark only splits a skewed join key across tasks if neither side comes
    directly from an aggregation.
    """
    lookup = materialize(lookup)
    return BloomFilter(lookup, key).passing(rows, key).join(lookup, key)


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of each multi-node ``bucket``, with the bucket's ``size`` and first node as ``partner``."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("partner")
    )
    return _prefiltered_join(members, buckets.filter(F.col("size") > 1), "bucket")


def _word_sequences(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the hashed ``words`` of the given nodes. Rereading their texts is cheaper than storing every node's."""
    node_keys = materialize(nodes.select("node", "key"))
    words = map_texts(lambda text: word_hashes(text).tobytes(), "binary", "text")
    sequences = (
        BloomFilter(node_keys, "key")
        .passing(texts, "key")
        .select("key", words.alias("words"))
    )
    return sequences.dropDuplicates(["key"]).join(node_keys, "key").drop("key")


def _shingles(words: pa.Scalar, method: OrderMinHash) -> np.ndarray:
    return method.shingles(np.frombuffer(words.as_py(), "<u4"))


def _verified(
    pairs: DataFrame, sequences: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the distinct (``node``, ``partner``) pairs that pass the alignment check, materialized."""

    def align_pairs(left_words: pa.Array, right_words: pa.Array) -> pa.Array:
        matches = [
            method.are_similar(_shingles(a, method), _shingles(b, method))
            for a, b in zip(left_words, right_words)
        ]
        return pa.array(matches, pa.bool_())

    pairs = canonicalize_edges(pairs)
    if pairs.isEmpty():
        return pairs
    joined = skew_aware_lookup_join(
        pairs, [sequences.select("node", "words")], ["node"]
    )
    joined = skew_aware_lookup_join(
        joined,
        [sequences.select("node", "words").toDF("partner", "other")],
        ["partner"],
    )
    return materialize(
        joined.filter(F.arrow_udf(align_pairs, "boolean")("words", "other")).select(
            "node", "partner"
        )
    )


def _find_unresolved_nodes(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes of buckets with a pair that was neither compared nor connected through the first node."""
    other_members = members.filter(
        (F.col("size") > 2) & (F.col("node") != F.col("partner"))
    )
    unresolved_buckets = (
        other_members.join(edges, ["node", "partner"], "left_anti")
        .select("bucket")
        .distinct()
    )
    return (
        _prefiltered_join(members, unresolved_buckets, "bucket")
        .select("node")
        .distinct()
    )


def _rare_shingles(sequences: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the prefix shingles of each ``node``: those that could be the rarest one it shares with a similar text.

    The overlap is then limited to that shingle and the more frequent ones. Together with the node's ``length`` in
    shingles, this gives ``longest``, the maximum length of a text for which that overlap meets the threshold.
    """

    def number_shingles(words_batch: pa.Array) -> pa.Array:
        arrays = [
            with_occurrence_numbers(_shingles(words, method)).view(np.int64)
            for words in words_batch
        ]
        return pa.array(arrays, pa.list_(pa.int64()))

    numbered = sequences.select(
        "node", F.arrow_udf(number_shingles, "array<bigint>")("words").alias("shingles")
    )
    shingles = numbered.select(
        "node",
        F.size("shingles").alias("length"),
        F.explode_outer("shingles").alias("shingle"),
    )
    shared = _prefiltered_join(
        shingles,
        shingles.groupBy("shingle").count().filter(F.col("count") > 1),
        "shingle",
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    with_bounds = shared.withColumn(
        "longest", F.floor(max_overlap / method.needed_share) - F.col("length")
    )
    return with_bounds.filter(
        F.col("longest") >= F.floor(method.threshold * F.col("length"))
    ).drop("count")


def _passes_length_filter() -> Column:
    return (F.col("length") <= F.col("partner_longest")) & (
        F.col("partner_length") <= F.col("longest")
    )


def _pairs_with_centres(rare_shingles: DataFrame) -> DataFrame:
    """Pair each rare shingle's nodes with its centre: the node with the least unique text, so the likeliest match."""
    centre = F.min(
        F.struct(
            (F.col("length") - F.col("longest")).alias("lack"),
            "node",
            "length",
            "longest",
        )
    )
    centres = (
        rare_shingles.groupBy("shingle")
        .agg(centre.alias("centre"))
        .filter(F.col("centre.lack") <= 0)
    )
    centres = centres.select(
        "shingle", "centre.node", "centre.length", "centre.longest"
    )
    centres = centres.toDF("shingle", "partner", "partner_length", "partner_longest")
    return _prefiltered_join(rare_shingles, centres, "shingle").filter(
        _passes_length_filter()
    )


def _pairs_across_components(
    rare_shingles: DataFrame, components: DataFrame
) -> DataFrame:
    """Return all candidate pairs from different components that share a rare shingle and pass the length filter.

    Partners are pre-aggregated by component and length to avoid joining the members of a large component to each other.
    """
    rare_shingles = materialize(_with_component(rare_shingles, components))
    partners = rare_shingles.select(
        "shingle", "component", "length", "longest", "node"
    ).filter("length <= longest")
    partners = partners.toDF(
        "shingle", "partner_component", "partner_length", "partner_longest", "partner"
    )
    group_keys = ["shingle", "partner_component", "partner_length"]
    groups = partners.groupBy(*group_keys).agg(
        F.max("partner_longest").alias("partner_longest")
    )
    is_candidate = (F.col("component") != F.col("partner_component")) & (
        F.col("partner_length") <= F.col("length")
    )
    candidates = (
        _prefiltered_join(rare_shingles, groups, "shingle")
        .filter(is_candidate & _passes_length_filter())
        .drop("partner_longest")
    )
    return candidates.join(partners, group_keys).filter(_passes_length_filter())


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_duplicate_components(
    texts: DataFrame, nodes: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near duplicate."""
    members = materialize(_bucket_members(nodes))
    sequences = materialize(
        _word_sequences(texts, nodes.join(members.select("node").distinct(), "node"))
    )
    edges = _verified(members, sequences, method)

    unresolved = materialize(_find_unresolved_nodes(members, edges))
    if unresolved.isEmpty():
        return merge_components(edges)
    sequences = materialize(
        sequences.repartition(parallelism(texts.sparkSession), "node").join(
            unresolved, "node"
        )
    )
    rare_shingles = materialize(_rare_shingles(sequences, method))
    components = merge_components(
        edges.union(_verified(_pairs_with_centres(rare_shingles), sequences, method))
    )
    return merge_components(
        _verified(
            _pairs_across_components(rare_shingles, components), sequences, method
        ),
        components,
    )


def _assign_duplicate_classes(
    documents: DataFrame, method: OrderMinHash, id_column: str, text: str
) -> DataFrame:
    """Return each row's ``key``, ``class_id``, ``class_size`` and ``kept`` flag."""
    texts = documents.select(
        row_key(id_column, text).alias("key"), as_column(text).alias("text")
    )
    rows = materialize(_compute_sketches(texts, method))
    nodes = rows.groupBy("digest").agg(
        F.min(F.struct(F.col("row").alias("node"), "key", "buckets")).alias("first")
    )
    nodes = materialize(nodes.select("digest", "first.*"))
    components = materialize(
        _with_component(nodes, _find_duplicate_components(texts, nodes, method)).select(
            "digest", "component"
        )
    )

    rows = materialize(
        skew_aware_lookup_join(
            rows.select("key", "row", "digest"), [components], ["digest"]
        ).drop("digest")
    )
    sort_key = F.struct(
        F.col("key.id").isNull().alias("unnamed"), "key.id", "key.text_hash", "row"
    )
    classes = materialize(
        rows.groupBy("component").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("class_size")
        )
    )
    class_id = F.col("first.id").alias("class_id")
    is_kept = (F.col("row") == F.col("first.row")).alias("kept")
    return skew_aware_lookup_join(rows, [classes], ["component"]).select(
        "key", class_id, "class_size", is_kept
    )


def find_near_duplicates(
    documents: DataFrame,
    method: OrderMinHash = DEFAULT_METHOD,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's id, ``class_id`` (the smallest id in its class), ``class_size`` and ``kept`` flag.

    A class contains all texts that are transitively connected as near duplicates. Texts are compared in full, ignoring
    case and punctuation. Exactly one row per class is ``kept``, even with duplicate rows or ids: one with the smallest
    id, nulls last. Null, empty and blank texts form one class. Other columns are ignored.
    """
    assignments = _assign_duplicate_classes(documents, method, id_column, text)
    return assignments.select(
        F.col("key.id").alias(id_column), "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: OrderMinHash = DEFAULT_METHOD,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the full rows that ``find_near_duplicates`` marks as kept. Rows without duplicates are not shuffled."""
    key = row_key(id_column, text)
    key_column = unique_column_name(documents, "key")
    keep_flags = _assign_duplicate_classes(documents, method, id_column, text).groupBy(
        F.col("key").alias(key_column)
    )
    keep_flags = keep_flags.agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    duplicate_keys = materialize(keep_flags.filter(~F.col("all_stay")))
    candidates, unaffected = BloomFilter(duplicate_keys, key_column).split(
        documents, key
    )
    retained = candidates.withColumn(key_column, key).join(
        duplicate_keys.filter(~F.col("one_stays")).select(key_column),
        key_column,
        "left_anti",
    )
    return unaffected.union(retained.dropDuplicates([key_column]).drop(key_column))


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_METHOD.threshold
) -> DataFrame:
    """Return each document's near-duplicate class, the class size, and whether to keep the document."""
    return find_near_duplicates(
        read_repartitioned(spark, data_dir, "documents", "doc_id", "text"),
        OrderMinHash(threshold),
    )
