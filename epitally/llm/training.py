"""Shared training utilities: bounded, deterministic sampling and corpus scoring with a held-out fold."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.columns import as_column
from epitally.llm.corpus import in_fold, empty_if_null, read_corpus, read_repartitioned
from epitally.session import parallelism
from epitally.storage import materialize

SAMPLING_RANGE = 1 << 53


def draw(value: Column) -> Column:
    """Hash ``value`` to a pseudorandom number in [0, 1). It is deterministic, so task retries give the same result."""
    return (
        F.pmod(F.xxhash64(F.lit("draw"), value), F.lit(SAMPLING_RANGE)) / SAMPLING_RANGE
    )


def distinct_sample(df: DataFrame, text: str, fraction: Column | float) -> DataFrame:
    """Sample rows by the hash of ``text`` and deduplicate them.

    Duplicates are sampled together, so each task deduplicates its own rows before the shuffle.
    """
    return df.filter(draw(F.col(text)) < fraction).distinct()


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    max_chars: int,
    id_column: str,
    text: str,
) -> DataFrame:
    """Return a materialized random sample of untruncated labelled texts, with ``draw``, ``label`` and ``text``.

    The sample has at most ``max_rows`` rows and ``max_chars`` characters. Labels other than 0 and 1 are ignored,
    conflicting labels for an id resolve to 1, and texts are deduplicated per label. The ids are sampled first and
    broadcast, so only the sampled texts are shuffled.
    """
    labelled = labels.select(
        as_column(id_column).alias("id"),
        as_column(label).try_cast("int").alias("label"),
    )
    labelled = labelled.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
    fraction = (
        1.5 * max_rows / max(labelled.agg(F.approx_count_distinct("id")).first()[0], 1)
    )
    sampled_ids = (
        labelled.filter(draw(F.col("id")) < fraction)
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sampled_ids = (
        sampled_ids.withColumn("draw", draw(F.col("id")))
        .orderBy("draw")
        .limit(max_rows)
    )

    texts = documents.select(
        as_column(id_column).alias("id"), empty_if_null(text).alias("text")
    )
    examples = (
        texts.join(F.broadcast(sampled_ids), "id")
        .groupBy("text", "label")
        .agg(F.min("draw").alias("draw"))
    )
    examples = materialize(
        examples.repartition(parallelism(documents.sparkSession), "draw")
    )
    examples = examples.filter(F.length("text") <= max_chars)
    sizes = sorted(examples.groupBy("draw").agg(F.sum(F.length("text"))).collect())
    over_limit = (
        row.draw
        for row, total in zip(sizes, accumulate(size for _, size in sizes))
        if total > max_chars
    )
    return examples.filter(F.col("draw") < next(over_limit, 1.0))


def held_out_scores(
    spark: SparkSession,
    data_dir: str,
    fit: Callable,
    score: Callable,
    folds: int,
    fold: int,
    threshold: float,
) -> DataFrame:
    """Fit a classifier with one fold of the labels held out, then score all documents.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``, which is 1 when ``score >= threshold``.
    """
    documents = read_repartitioned(spark, data_dir, "documents", "doc_id", "text")
    held_out = in_fold("doc_id", folds, fold)
    model = fit(documents, read_corpus(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= threshold).cast("int")
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
