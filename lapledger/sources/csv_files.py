"""Read and write UTF-8 CSV with a header, preserving whitespace, quotes and line breaks."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_RECORD_COLUMN = "unreadable_line"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(
    df: DataFrame,
    folder: str,
    *,
    null_marker: str = "",
    partition_by: str | None = None,
    lines_per_file: int = 0,
) -> None:
    """Write CSV to a new folder. Empty strings are quoted to distinguish them from nulls."""
    writer = df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        nullValue=null_marker,
        emptyValue='""',
        maxRecordsPerFile=lines_per_file,
    )
    (writer.partitionBy(partition_by) if partition_by else writer).csv(folder)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    null_marker: str = "",
    line_end: str = "\n",
    keep_unreadable: bool = False,
) -> DataFrame:
    """Read CSV files with an explicit schema, failing if a header does not match it.

    Malformed records also fail the read unless ``keep_unreadable`` is set, which captures their raw
    text in a corrupt record column. Values may span lines, so each file is read by a single task.
    """
    if keep_unreadable:
        schema = StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())])
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        lineSep=line_end,
        enforceSchema=False,
        recursiveFileLookup=True,
        # With an empty null marker, Spark would also read quoted empty strings as null.
        nullValue=null_marker or uuid4().hex,
        mode="PERMISSIVE" if keep_unreadable else "FAILFAST",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    return reader.csv(path)
