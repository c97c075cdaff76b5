"""File and relational-table writers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_vectors(df: DataFrame) -> DataFrame:
    """Vector columns as arrays of doubles, joined by ';' so CSV can hold them."""
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.linalg import VectorUDT

    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, VectorUDT):
            c = F.concat_ws(";", vector_to_array(c).cast("array<string>"))
        elif isinstance(f.dataType, T.ArrayType):
            c = F.concat_ws(";", c.cast("array<string>"))
        cols.append(c.alias(f.name))
    return df.select(*cols)


# Writer settings that keep text exact: quotes doubled, no trimming of
# leading or trailing spaces.
CSV_FILE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV files with a header; vectors and arrays are flattened first."""
    (
        flatten_vectors(df)
        .write.mode(mode)
        .options(**CSV_FILE_OPTIONS)
        .option("header", True)
        .csv(path)
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    max_writers: int = 5,
    properties: dict[str, str] | None = None,
) -> None:
    """Append (by default) to a relational table with at most ``max_writers`` connections.

    Spark coalesces the frame to ``numPartitions`` before writing, so the
    database never sees more concurrent writers than that.
    """
    (
        df.write.mode(mode)
        .option("numPartitions", str(max_writers))
        .jdbc(url, table, properties=dict(properties or {}))
    )


def append_table(df: DataFrame, target: str, max_writers: int = 5, **jdbc_properties: str) -> None:
    """Append to a relational table: a JDBC URL (``jdbc:...#table``) or a Parquet table folder.

    Either way at most ``max_writers`` tasks write at once.
    """
    if target.startswith("jdbc:"):
        url, _, table = target.partition("#")
        write_jdbc(df, url, table, "append", max_writers, jdbc_properties)
    else:
        df.coalesce(max_writers).write.mode("append").parquet(target)
