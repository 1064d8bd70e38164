"""Table storage formats, with the reader and writer options needed for a lossless round trip."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its write and read options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer in overwrite mode."""
        return (
            df.write.format(self.name).options(**self.write_options).mode("overwrite")
        )

    def reader(self, spark: SparkSession, schema: StructType) -> DataFrameReader:
        """Return a reader with an explicit schema."""
        return spark.read.format(self.name).options(**self.read_options).schema(schema)


PARQUET = FileFormat("parquet")

# A code point that Unicode reserves for internal use. Serves as a sentinel where CSV defaults can occur in real text.
_NONCHARACTER = chr(0xFDD0)

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": _NONCHARACTER,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# CSV that preserves whitespace, quotes and newlines. Null is written as an empty field and the empty string as "",
# which the reader distinguishes as long as nullValue is not the empty string. Multiline files are not splittable, so
# the number of records per file is capped.
CSV = FileFormat(
    "csv",
    write_options={**_CSV_DIALECT, "maxRecordsPerFile": "1000000"},
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": _NONCHARACTER + "null",
    },
)
