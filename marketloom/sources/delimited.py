"""Comma-separated tables with a header line, the form in which public data sets arrive.

The schema follows the header, so columns may stand in any order. Nothing is guessed from the
values: "007" stays text. Quotes inside quoted fields are doubled; backslashes are plain text.
Quoted fields may not hold line breaks, so that large files can be split over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.sources.tables import require_columns

OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_delimited(spark: SparkSession, path: str, type_of: Callable[[str], str], required=()) -> DataFrame:
    """The table at ``path`` (a file or folder, plain or compressed), typed by ``type_of(column)``.

    Empty fields and empty texts are null. A missing file, a missing column, a value that does not
    fit its type, or a file whose header differs from the others' is an error.
    """
    reader = spark.read.options(**OPTIONS)
    names = reader.csv(path).columns
    schema = ", ".join(f"`{name.replace('`', '``')}` {type_of(name)}" for name in names)
    df = reader.options(mode="FAILFAST", enforceSchema=False).schema(schema).csv(path)
    require_columns(df, required, path)
    return df.select(*[F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) if kind == "string" else F.col(f"`{name}`")
                       for name, kind in df.dtypes])
