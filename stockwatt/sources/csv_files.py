"""CSV readers and write options for lossless round trips.

Spark's defaults trim whitespace, escape with backslashes, split records at quoted newlines and read
an empty string as null. In this dialect, quotes are doubled, null is an empty field and the empty
string is ``""``, matching how databases and spreadsheets read CSV.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
MALFORMED_RECORD = "malformed_record"

# Multiline CSV files are not splittable across tasks, so cap the number of records per file.
WRITE_OPTIONS = {
    **DIALECT,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "maxRecordsPerFile": "1000000",
}


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str, **options: str
) -> DataFrame:
    """Read CSV files with a header, failing by default on records that do not match ``schema``."""
    # Spark replaces an unquoted empty field with this sentinel and then converts it to null. With
    # the default nullValue (the empty string), a quoted empty field would become null too.
    null_sentinel = uuid.uuid4().hex
    defaults = {
        **DIALECT,
        "multiLine": "true",
        "nullValue": null_sentinel,
        "mode": "FAILFAST",
    }
    return spark.read.options(**{**defaults, **options}).csv(list(paths), schema)


def read_csv_permissive(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    *,
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Read third-party CSV files in permissive mode, keeping the raw text of malformed records.

    ``schema`` must match the header's column order. Disabling ``quoted_line_breaks`` makes the
    files splittable across tasks.
    """
    return read_csv(
        spark,
        paths,
        f"{schema}, {MALFORMED_RECORD} string",
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=MALFORMED_RECORD,
        multiLine=str(quoted_line_breaks),
    )
