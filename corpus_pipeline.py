"""Five-stage pipeline from raw documents to token ids. Each stage processes the full output of the previous one.

A stage is a function that takes a session, the documents, and the corpus data directory. All but the last preserve the
input schema. Every stage processes texts without truncation, passes other columns through regardless of their names
and values, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from epitally.llm.byte_bpe import ROUND_TRIP_OUTPUTS, ByteBpe, encode_texts
from epitally.llm.corpus import read_corpus
from epitally.llm.decontamination import drop_contaminated
from epitally.llm.exact_dedup import drop_exact_duplicates
from epitally.llm.language_id import fit_languages, keep_known_languages
from epitally.llm.near_dedup import drop_near_duplicates
from epitally.operators.skew import repartition_for_parsing
from epitally.storage import ScratchTable, temporary_tables

BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless a size is already configured, since each batch is held twice off-heap."""
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, BATCH_SIZE)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the document labels and drop texts that match none of the labelled languages.

    Null and empty texts, and texts without letters, are dropped. Unlabelled rows are classified by their text like any
    other row. If no row has a label, all texts containing a letter are kept. Duplicate rows are all kept or all dropped.
    """
    _set_default_arrow_batch_size(spark)
    docs = repartition_for_parsing(docs, "doc_id")
    return keep_known_languages(docs, fit_languages(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose texts are identical apart from whitespace.

    Keeps the longest document, breaking ties by smallest id (nulls last). Duplicate rows collapse to one. Null, empty
    and blank texts all count as duplicates of each other.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near duplicates.

    Keeps the document with the smallest id (nulls last). Duplicate rows collapse to one. Null, empty and blank texts
    all count as duplicates of each other.
    """
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Null and empty texts are kept. Rows with a null or duplicate id are each evaluated on their own text.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count, and digests of the ids and the decoded bytes.

    Null and empty texts have no tokens. All rows are kept, and the new columns overwrite any with the same names.
    """
    _set_default_arrow_batch_size(spark)
    return encode_texts(
        docs, ByteBpe.from_file(), outputs=["token_ids", *ROUND_TRIP_OUTPUTS]
    ).drop("text")


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage.

    After each stage, its temporary tables and the previous result are released, so at most two copies are stored.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    previous_result = None
    for _, stage in STAGES:
        with temporary_tables():
            result = ScratchTable(stage(spark, docs, sf_dir))
        if previous_result:
            previous_result.release()
        docs, previous_result = result.rows, result
    return docs
