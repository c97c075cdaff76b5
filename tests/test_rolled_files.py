import random
from datetime import datetime, timedelta

import pytest
from comparison import rows_of

from shoplens.session import new_work_dir
from shoplens.sinks import rolled_files
from shoplens.sinks.rolled_files import Limits, land_rolled

SCHEMA = "file_path string, line_no int, line string, arrival_ts timestamp_ntz"


def made_up_lines(n, seed):
    draw, when = random.Random(seed), datetime(2026, 7, 1, 20)
    rows = []
    for i in range(n):
        when += timedelta(seconds=draw.choice([0, 0, 1, 5, 90]))
        text = draw.choice(["", "é" * draw.randint(1, 30), "x" * draw.randint(1, 60), "y" * 300]) if i % 40 else "z" * 900
        rows.append((f"f{seed}-{i % 3}", i, text + "\r" * (i % 2), when))
    return rows


def rolled(rows, limits, files_before=()):
    """The same division, line by line."""
    out, numbers, current = [], dict(files_before), None
    for _, _, line, when in sorted(rows, key=lambda r: (r[3], r[0], r[1])):
        day, line = when.strftime("%y-%m-%d"), line.removesuffix("\r")
        size = len(line.encode()) + 1
        fits = current and current[0] == day and current[1] < limits.lines and current[2] + size <= limits.size
        if not fits or when - current[3] > timedelta(seconds=limits.seconds):
            numbers[day] = numbers.get(day, 0) + 1
            current = [day, 0, 0, when]
        current[1], current[2] = current[1] + 1, current[2] + size
        out.append((day, numbers[day], current[1], line))
    return out, numbers


@pytest.mark.parametrize("limits", [Limits(7, 500, 120), Limits(20, 1500, 100_000), Limits(20, 10**9, 40)])
def test_files_are_rolled_by_lines_size_and_age(spark, limits):
    rows, path = made_up_lines(900, 1), new_work_dir(spark, "rolled-test")
    first, numbers = rolled(rows, limits)
    lines = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), SCHEMA)
    assert rows_of(land_rolled(lines, path, limits, block_lines=50)) == rows_of(first)
    later = made_up_lines(60, 3)
    second, _ = rolled(later, limits, numbers)
    both = lines.union(spark.createDataFrame(later, SCHEMA))
    for _ in range(2):
        assert rows_of(land_rolled(both, path, limits, block_lines=50)) == rows_of(first + second)


def test_a_stopped_run_is_finished_by_the_next(spark, monkeypatch):
    path, limits = new_work_dir(spark, "rolled-test"), Limits(7, 500, 120)
    rows = made_up_lines(100, 1)
    lines = spark.createDataFrame(rows, SCHEMA)

    def stop(plan, folder):
        rolled_files_write(plan.where("file_no % 2 = 0"), folder).collect()
        raise RuntimeError("stopped")

    rolled_files_write = rolled_files._write_texts
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(rolled_files, "_write_texts", stop)
        land_rolled(lines, path, limits)
    assert rows_of(land_rolled(lines, path, limits)) == rows_of(rolled(rows, limits)[0])


def test_no_lines(spark):
    lines = spark.createDataFrame([], SCHEMA)
    assert land_rolled(lines, new_work_dir(spark, "rolled-test")).isEmpty()
