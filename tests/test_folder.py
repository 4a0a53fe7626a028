"""A folder of delivered files read back, also when its files are split."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from brewfleet.sources.folder import list_folder, read_lines
from brewfleet.sources.landing import discover_files

# Made-up files: names and lines that reading could mistake.
FILES = {
    "a-Product_History.dat": "machine_id;timestamp\r\n7;x\r\n\r\n",
    "archive/old one+2%.dat.part": "  é;\"b\" \n\n\n7;x\n7;x\n",
    "no end": "last line without an end",
    "deep/er/empty.dat": "",
    "b-Info_Message_History.dat": "".join(f"{n};{'x' * (n % 97)}\n" for n in range(5000)),
}


def test_folder_is_read_line_by_line(spark, tmp_folder):
    for name, text in FILES.items():
        path = os.path.join(tmp_folder, "landing", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(text)
    expected = [(name, n, line) for name, text in FILES.items()
                for n, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1)]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in ("128m", "7000b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            found = read_lines(spark, f"{tmp_folder}/landing", f"{tmp_folder}/lines-{split}")
            assert sorted(map(tuple, found.collect())) == sorted(expected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    listing = list_folder(spark, f"{tmp_folder}/landing")
    assert {r["file_path"]: r["size_bytes"] for r in listing.collect()} == {
        name: len(text.encode()) for name, text in FILES.items() if text}
    assert listing.where(F.col("modified_at").isNull()).count() == 0
    assert {r["file_name"] for r in discover_files(listing).collect()} == {
        "a-Product_History.dat", "b-Info_Message_History.dat"}
