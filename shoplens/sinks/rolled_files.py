"""Landing of lines in daily text files that are rolled by number of lines, size and age.

Where a file ends depends on where it began, so the files of a day form a chain.  To
follow it on many tasks, a day is cut into blocks of lines.  Each block works out, for
every place at which a file can begin near its start, where the first file beyond its end
begins.  Going along the blocks of a day is then one lookup for each.

What a run will land is written as a plan first, and the text files after it.  A run that
was stopped is finished by the next one from its plan, under the same file names, so every
line is landed once.  One writer works on a landing folder at a time.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.messages import strip_one_cr
from shoplens.operators.ordering import with_position
from shoplens.streaming.io import folder_names

# Tasks receive this module's code by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_KEYS = ["file_path", "line_no"]
PLAN_SCHEMA = "file_path string, line_no int, line string, day string, place bigint, file_no bigint"
LANDED_SCHEMA = "day string, file_no bigint, position bigint, line string"
BLOCK_LINES = 100_000


class Limits(NamedTuple):
    """What a file holds at most; a single longer line has a file of its own."""

    lines: int = 5000
    size: int = 102_400
    seconds: int = 1800


def next_starts(sizes: np.ndarray, arrived: np.ndarray, limits: Limits) -> np.ndarray:
    """For a file that begins at each line, the line at which the next one begins."""
    places = np.arange(len(sizes))
    filled = np.concatenate([[0], np.cumsum(sizes)])
    by_size = np.searchsorted(filled, filled[:-1] + limits.size, side="right") - 1
    by_age = np.searchsorted(arrived, arrived + limits.seconds * 1_000_000, side="right")
    return np.maximum(places + 1, np.minimum(np.minimum(by_size, by_age), places + limits.lines))


def _block_passages(block: pd.DataFrame, limits: Limits) -> pd.DataFrame:
    """For each place at which a first file can begin in a block: where the next block's first one begins, and how many files begin here."""
    block = block.sort_values("place")
    own = int((~block["ahead"]).sum())
    following = next_starts(block["size"].to_numpy(), block["arrived"].to_numpy(), limits).tolist()
    exits, files = [0] * own, [0] * own
    for i in range(own - 1, -1, -1):
        j = following[i]
        exits[i], files[i] = (j - own, 1) if j >= own else (exits[j], files[j] + 1)
    found = np.array([exits, files]).T[: limits.lines]
    # Neighbouring places mostly lead to the same one, so only changes are kept.
    changes = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]).any(axis=1)]))
    kept = [changes, found[changes, 0], found[changes, 1]]
    first = block.iloc[0]
    return pd.DataFrame([[first["day"], first["block"], own, *kept]], columns=["day", "block", "own", "entries", "exits", "files"])


def _follow_blocks(day: pd.DataFrame) -> pd.DataFrame:
    """Where the first file of each block of a day begins, and how many files begin before the block."""
    rows, entry, before = [], 0, int(day["files_before"].iloc[0])
    for r in day.sort_values("block").itertuples():
        rows.append((r.day, r.block, entry, before))
        if entry < r.own:
            step = np.searchsorted(r.entries, entry, side="right") - 1
            entry, before = int(r.exits[step]), before + int(r.files[step])
    return pd.DataFrame(rows, columns=["day", "block", "entry", "files_before"])


def _number_files(block: pd.DataFrame, limits: Limits) -> pd.DataFrame:
    """Give each line of a block the number of its file."""
    block = block.sort_values("place")
    following = next_starts(block["size"].to_numpy(), block["arrived"].to_numpy(), limits)
    starts, i = [], int(block["entry"].iloc[0])
    while i < len(block):
        starts.append(i)
        i = int(following[i])
    number = block["files_before"].to_numpy() + np.searchsorted(starts, np.arange(len(block)), side="right")
    return block.assign(file_no=number)[["file_path", "line_no", "line", "day", "place", "file_no"]]


def assign_files(lines: DataFrame, files_so_far: DataFrame, limits: Limits = Limits(), block_lines: int = BLOCK_LINES) -> DataFrame:
    """Divide lines into daily files, in order of arrival, path and line number.

    ``lines`` holds ``file_path, line_no, line, arrival_ts``; ``files_so_far`` holds the
    number of files (``files_before``) that a ``day`` has already.  Adds ``day``
    (``yy-MM-dd``), ``place`` (from 0 within the day) and ``file_no``.  A carriage return
    at the end of a line is removed.
    """
    block_lines = max(block_lines, limits.lines)
    clean = lines.select(*LINE_KEYS, strip_one_cr(F.col("line")).alias("line"), F.col("arrival_ts").cast("timestamp_ntz").alias("arrival_ts"))
    order = [F.col(c).asc() for c in ("arrival_ts", *LINE_KEYS)]
    placed = with_position(clean.withColumn("day", F.date_format("arrival_ts", "yy-MM-dd")), order)
    # One row for each calendar day.
    firsts = placed.groupBy("day").agg(F.min("position").alias("first"))
    numbered = (
        placed.join(F.broadcast(firsts), "day")
        .withColumn("place", F.col("position") - F.col("first"))
        .withColumn("block", F.floor(F.col("place") / block_lines))
        .withColumn("size", F.octet_length("line").cast("bigint") + 1)
        .withColumn("arrived", F.unix_micros(F.col("arrival_ts").cast("timestamp")))
        .drop("position", "first", "arrival_ts")
    )
    # The last file of a block can reach into the next one by as many lines as a file holds.
    reaches_back = (F.col("place") % block_lines < limits.lines) & (F.col("block") > 0)
    own, ahead = (F.struct((F.col("block") - n).alias("block"), F.lit(n > 0).alias("ahead")) for n in (0, 1))
    seen_by = F.explode(F.when(reaches_back, F.array(own, ahead)).otherwise(F.array(own)))
    seen = numbered.select("day", "place", "size", "arrived", seen_by.alias("b")).select("day", "place", "size", "arrived", "b.*")
    passages = seen.groupBy("day", "block").applyInPandas(
        lambda block: _block_passages(block, limits), "day string, block bigint, own bigint, entries array<bigint>, exits array<bigint>, files array<bigint>"
    )
    known = passages.join(F.broadcast(files_so_far), "day", "left").na.fill(0, ["files_before"])
    entries = known.groupBy("day").applyInPandas(_follow_blocks, "day string, block bigint, entry bigint, files_before bigint")
    return numbered.join(entries, ["day", "block"]).groupBy("day", "block").applyInPandas(lambda block: _number_files(block, limits), PLAN_SCHEMA)


def _complete(spark: SparkSession, folder: str) -> list[str]:
    return sorted(name for name in folder_names(spark, folder) if "_SUCCESS" in folder_names(spark, f"{folder}/{name}"))


def _write_texts(plan: DataFrame, folder: str) -> DataFrame:
    """Write each planned file as text; returns the names of those written.

    A task that runs twice writes the same file again.
    """
    jvm = plan.sparkSession._jvm.org.apache.hadoop.fs
    place = jvm.Path(folder)
    root = place.getFileSystem(plan.sparkSession._jsc.hadoopConfiguration()).makeQualified(place).toString()
    root = root.replace("file:/", "/", 1) if root.startswith("file:/") else root

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, top = fs.FileSystem.from_uri(root)
        for batch in batches:
            names = []
            for row in batch.to_pylist():
                name = f"events-{row['day']}-{row['file_no']:09d}.txt"
                storage.create_dir(f"{top}/{row['day']}", recursive=True)
                unfinished = f"{top}/{row['day']}/.{name}-{uuid.uuid4().hex}"
                with storage.open_output_stream(unfinished) as out:
                    out.write(row["content"].encode())
                storage.move(unfinished, f"{top}/{row['day']}/{name}")
                names.append(name)
            yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string())})

    ordered = F.array_sort(F.collect_list(F.struct("place", "line")))
    files = plan.groupBy("day", "file_no").agg(F.concat(F.array_join(ordered["line"], "\n"), F.lit("\n")).alias("content"))
    return files.mapInArrow(write, "name string")


def land_rolled(lines: DataFrame, path: str, limits: Limits = Limits(), block_lines: int = BLOCK_LINES) -> DataFrame:
    """Land the lines that no earlier run has landed under ``path``; returns all landed lines.

    Files are named ``events-yy-MM-dd-<number>.txt``.  New lines of a day that has files
    already begin a new one.
    """
    spark = lines.sparkSession
    plans, done = f"{path}/plans", f"{path}/landed"
    earlier = _complete(spark, plans)
    new = lines.dropDuplicates(LINE_KEYS)
    so_far = spark.createDataFrame([], "day string, files_before bigint")
    if earlier:
        planned = spark.read.schema(PLAN_SCHEMA).parquet(*[f"{plans}/{name}" for name in earlier])
        new = new.join(planned, LINE_KEYS, "left_anti")
        so_far = planned.groupBy("day").agg(F.max("file_no").alias("files_before"))
    if not new.isEmpty():
        name = f"{len(earlier):06d}-{uuid.uuid4().hex[:8]}"
        assign_files(new, so_far, limits, block_lines).write.parquet(f"{plans}/{name}")
        earlier.append(name)
    for name in sorted(set(earlier) - set(_complete(spark, done))):
        plan = spark.read.schema(PLAN_SCHEMA).parquet(f"{plans}/{name}")
        _write_texts(plan, f"{path}/files").write.mode("overwrite").parquet(f"{done}/{name}")
    return read_landed(spark, path)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed lines: ``day, file_no``, ``position`` within the file, and ``line``."""
    if not folder_names(spark, f"{path}/files"):
        return spark.createDataFrame([], LANDED_SCHEMA)
    texts = spark.read.text(f"{path}/files/*/events-*.txt", wholetext=True)
    name = F.regexp_extract("_metadata.file_name", r"^events-(.{8})-([0-9]+)\.txt$", 1).alias("day")
    number = F.regexp_extract("_metadata.file_name", r"^events-(.{8})-([0-9]+)\.txt$", 2).cast("bigint").alias("file_no")
    content = F.expr("left(value, length(value) - 1)")
    lines = texts.select(name, number, F.posexplode(F.split(content, "\n", -1)).alias("position", "line"))
    return lines.withColumn("position", F.col("position").cast("bigint") + 1)
