"""CSV sink and source with an exact round trip.

The programs this library serves load their inputs from header CSV with
inferred types and permissive parsing.  ``write_csv`` writes a table so that
every value survives: no white space is trimmed, values holding the separator,
quotes or line breaks are quoted (quotes doubled), a NULL is an empty unquoted
field and an empty text is a quoted empty field.  ``read_csv`` reads such
files back with the header, inferred types and malformed lines kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Marker the reader maps to NULL.  Empty unquoted fields are returned as this
# marker by the parser and so become NULL, while a quoted empty field stays
# an empty string.
_NULL_MARKER = "\u0000<null>\u0000"

# A file whose records span lines is read by one task, so files are kept small.
_ROWS_A_FILE = 200_000


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as header CSV part files below ``path``, which must not exist yet."""
    (df.write
       .option("header", True)
       .option("maxRecordsPerFile", _ROWS_A_FILE)
       .option("quote", '"')
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read header CSV with inferred (or given) types, keeping malformed lines.

    Short lines are padded with NULL and extra fields dropped (``PERMISSIVE``).
    ``multi_line`` lets a quoted record span line breaks; it makes each file a
    single split, so writers should produce many part files.
    """
    reader = (spark.read
              .option("header", True)
              .option("mode", "PERMISSIVE")
              .option("quote", '"')
              .option("escape", '"')
              .option("nullValue", _NULL_MARKER)
              .option("multiLine", multi_line))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
