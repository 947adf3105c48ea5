"""Export files that several tasks read give the rows that files read whole give."""

from __future__ import annotations

from pathlib import Path

import pytest

from portfel.operators import broker
from portfel.plans import exports
from portfel.sources.broker_exports import HEADER

# Made up for the test: an order line, and one whose side is unknown.
ORDER = "Zrealizowane;ŻYWIEC;WWA-GPW;K;24;24;0,647;PLN;;12.03.2025 10:00:00"
UNKNOWN_SIDE = ORDER.replace(";K;", ";Q;")


@pytest.fixture
def small_blocks(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "3000")
    yield
    spark.conf.set(name, before)


def land(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def judged(checked) -> list[str]:
    rows = broker.orders_and_rejects(checked, "price_exact", "commission_exact").drop("modification_time").collect()
    return sorted(map(str, rows))


def test_encodings_line_ends_and_headers(spark, tmp_path, small_blocks):
    text = lambda *lines, end="\r\n": end.join(["Historia zleceń", HEADER, *lines])
    mark = b"\xef\xbb\xbf"
    files = {
        "7/windows.csv": text(*[ORDER] * 60).encode("cp1250"),
        "7/marked a+b%20.csv": mark + text(*[ORDER] * 60, "").encode(),
        "7/marked no end.csv": mark + text(*[ORDER] * 60, end="\n").encode(),
        "7/one bad.csv": text(*[ORDER] * 50, UNKNOWN_SIDE, ORDER, "", ORDER).encode("cp1250"),
        "7/two headers.csv": text(*[ORDER] * 30, HEADER, ORDER).encode("cp1250"),
        "7/no header.csv": "\n".join([ORDER] * 40).encode("cp1250"),
        "7/not utf-8.csv": mark + text(*[ORDER] * 40).encode() + b"\n\xff\xfe",
        "7/utf-8 unmarked.csv": text(*[ORDER] * 20).encode(),
        "7/only a mark.csv": mark,
        "7/empty.csv": b"",
    }
    folder = land(tmp_path, files)
    want = exports.checked_folder(spark, folder)
    # From 4 bytes on all files but two are read in blocks, from 3000 on only some.
    for large_from in (4, 3000):
        assert judged(exports.checked_folder(spark, folder, large_from)) == judged(want)
