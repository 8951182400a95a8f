"""File formats with read and write options for lossless round trips."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

Reader = TypeVar("Reader", DataFrameReader, DataStreamReader)

# Spark stores the raw text of malformed records in this column.
CORRUPT_RECORD_COLUMN = "_corrupt_record"


def with_corrupt_record_column(schema: StructType) -> StructType:
    """Return a copy of ``schema`` with a column for malformed records."""
    return StructType(list(schema)).add(CORRUPT_RECORD_COLUMN, "string")


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, reader: Reader, schema: StructType) -> Reader:
        """Configure ``spark.read`` or ``spark.readStream`` with this format and ``schema``."""
        return reader.format(self.name).options(**self.read_options).schema(schema)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to ``path``, which must not already exist."""
        writer = df.write.format(self.name).options(**self.write_options)
        writer.save(path, partitionBy=list(partition_by) or None)


PARQUET = FileFormat("parquet")

# Spark's text formats truncate timestamps to milliseconds by default.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

JSON_LINES = FileFormat(
    "json", write_options={**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
)

_CSV_DIALECT = {"header": "true", "escape": '"'}

# CSV values may contain newlines, so the files are not splittable. Capping rows per file lets
# Spark parallelize reads regardless of how many rows each task wrote.
_CSV_ROWS_PER_FILE = 100_000

# An unquoted empty field is null and "" is an empty string. The reader only distinguishes them
# when nullValue is non-empty, so it is set to a Unicode noncharacter.
CSV = FileFormat(
    "csv",
    read_options={
        **_CSV_DIALECT,
        "nullValue": "\uffff",
        "multiLine": "true",
        "enforceSchema": "false",
    },
    write_options={
        **_CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": str(_CSV_ROWS_PER_FILE),
    },
)
