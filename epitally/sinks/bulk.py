"""Newline-delimited JSON for a search engine's bulk-indexing API."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.formats import FileFormat
from epitally.sinks.publish import PublishResult, publish_table

_ACTION_PREFIX = '{"index":{"_index":'


def write_bulk_documents(
    df: DataFrame, index: str, out_dir: str, name: str
) -> PublishResult:
    """Write each row as an action line and a document line, in a single value so a pair is never split across files."""
    action = f"{_ACTION_PREFIX}{json.dumps(index)}}}}}\n"
    pairs = df.select(F.concat(F.lit(action), F.to_json(F.struct("*"))).alias("value"))
    return publish_table(pairs, out_dir, name, FileFormat("text"))


def read_bulk_documents(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the documents in a bulk export, each with the ``index_name`` from its action line.

    Using the action prefix as the record delimiter keeps each pair in one record, regardless of input splits.
    """
    pairs = spark.read.text(path, lineSep=_ACTION_PREFIX).filter(F.col("value") != "")
    lines = F.split(F.concat(F.lit(_ACTION_PREFIX), "value"), "\n")
    return pairs.select(
        F.get_json_object(lines[0], "$.index._index").alias("index_name"),
        F.from_json(lines[1], schema, {"mode": "FAILFAST"}).alias("document"),
    ).select("index_name", "document.*")
