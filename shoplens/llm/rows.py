"""Shared helpers: Arrow batch mapping, bounded labelled samples, lineage cuts."""

from __future__ import annotations

import gc
import time
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from shoplens.session import checkpoint_root

SLICE_ROWS = 512


def map_rows(df: DataFrame, function: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``function(*columns)`` to every row; each tuple it yields is an output row.

    Rows travel in Arrow batches, which are worked off ``SLICE_ROWS`` at a time,
    so that few of them are ever held as Python objects.
    """
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = zip(*(c.to_pylist() for c in batch.slice(start, SLICE_ROWS).columns))
                out = [row for values in rows for row in function(*values)]
                columns = list(zip(*out)) or [()] * len(arrow)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later stages then neither recompute it nor depend on the executors that
    made it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk that shuffles behind a written table still hold.

    Spark deletes a shuffle's files once the garbage collector of its driver has
    found that no plan refers to them; a quiet driver would not collect for long.
    DataFrames that the caller still holds keep the files of what was built on them.
    """
    gc.collect()
    # A plan, what it refers to and the files of that go one after the other, each found by another pass.
    for _ in range(5):
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.2)


def hash_share(*columns: Column | str) -> Column:
    """A number in [0, 1) that depends on the values of ``columns`` alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def sample_per_class(df: DataFrame, label: str, row_id: str, rows: int) -> DataFrame:
    """About ``rows`` rows for each value of ``label``, drawn by a hash of ``row_id``.

    The draw is the same on every run and for every partitioning.  Classes with
    fewer rows are taken whole.  The number of classes must be small.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect() if r[0] is not None}
    if not counts:
        return df.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, rows / n))])
    return df.where(hash_share(F.col(row_id), F.lit("sample")) < share[F.col(label)])
