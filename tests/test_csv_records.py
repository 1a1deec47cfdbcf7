"""CSV files cut into records by many tasks, against Python's own reader."""

from __future__ import annotations

import csv
import random

import pytest

from storeflow import model
from storeflow.sources.ingest import csv_records, read_csv_text

FIELDS = model.RAW_SCHEMAS[model.REVIEWS].fieldNames()


def _made_up_rows(n: int) -> list[list[str]]:
    draw = random.Random(n)
    texts = ["", "plain", "a,b", 'said "so"', "two\nlines", "\n", "windows\r\nbreak", " spaces ", '"', "é\n\n" * 30, "x" * 300]
    return [[str(i), *(draw.choice(texts) for _ in FIELDS[1:])] for i in range(n)]


def _read(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: int(r[0]))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [50, 700, 10**6])
def test_records_of_one_file_in_many_blocks(spark, tmp_path, split_bytes, line_end):
    rows = _made_up_rows(120)
    with open(tmp_path / "reviews.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([FIELDS, *rows])
    found = read_csv_text(spark, str(tmp_path), model.REVIEWS, split_bytes)
    assert _read(found) == [tuple(v or None for v in row) for row in rows]
    if split_bytes < 1000:
        assert csv_records(spark, str(tmp_path / "reviews.csv"), split_bytes).rdd.getNumPartitions() > 10


def test_folder_of_files_and_blank_lines(spark, tmp_path):
    (tmp_path / "reviews.csv").mkdir()
    rows = _made_up_rows(40)
    for part in range(4):
        with open(tmp_path / "reviews.csv" / f"part-{part}.csv", "w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([FIELDS, *rows[part::4]])
            file.write("\n\n")
    assert _read(read_csv_text(spark, str(tmp_path), model.REVIEWS, 200)) == [tuple(v or None for v in r) for r in rows]


def test_a_file_with_an_odd_quote_is_read_whole(spark, tmp_path):
    lines = [",".join(FIELDS), '1,2,3,4,2024-01-01,a 5" pipe', "2,2,3,4,2024-01-01,next"]
    (tmp_path / "reviews.csv").write_text("\n".join(lines), encoding="utf-8")
    assert csv_records(spark, str(tmp_path / "reviews.csv")) is None
    assert [r[-1] for r in _read(read_csv_text(spark, str(tmp_path), model.REVIEWS))] == ['a 5" pipe', "next"]
