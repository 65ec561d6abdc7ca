"""Sources over real files in a temporary folder, and over listing tables."""

from __future__ import annotations

import gzip
import os

import pytest

from curata.schema import EXPECTED_HEADER
from curata.sources import classify_files, list_directory

HEADER = EXPECTED_HEADER + "\n"


def _line(cert, uprn, area, notes=""):
    cells = [cert, uprn, "1 High St", "AB1 2CD", "AR0001", "flat", "detached", area, "1", "C", "70", "3",
             "2021-01-01", "2021-01-02 10:00:00", "owner-occupied", notes]
    return ",".join(cells) + "\n"


def _write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as fh:
        fh.write(text)


@pytest.fixture()
def landing(tmp_path):
    root = str(tmp_path / "bucket")
    _write(f"{root}/incoming/a/x.csv", HEADER + _line("c1", "1", "100") + _line("c2", "2", "") + _line("c3", "3", "90"))
    _write(f"{root}/incoming/b/x.csv", HEADER + _line("c4", "1", "100", '"x ""y"", z\nsecond line"'))
    _write(f"{root}/incoming/b/a b.csv", HEADER + _line("c5", "5", "85"))
    _write(f"{root}/incoming/b/p+q.csv", HEADER + _line("c7", "7", "81"))
    _write(f"{root}/output/flats/stale.csv", HEADER + _line("c8", "8", "99"))
    _write(f"{root}/incoming/U.CSV", HEADER + _line("c6", "6", "85"))
    _write(f"{root}/incoming/s.xlsx", "PK")
    _write(f"{root}/incoming/notes.txt", "hello")
    return root


def test_list_directory_lists_every_file(spark, landing):
    keys = {r.object_key: r.size_bytes for r in list_directory(spark, landing).collect()}
    assert set(keys) == {
        "incoming/a/x.csv", "incoming/b/x.csv", "incoming/b/a b.csv", "incoming/b/p+q.csv", "incoming/U.CSV",
        "output/flats/stale.csv",
        "incoming/s.xlsx", "incoming/notes.txt",
    }
    assert keys["incoming/s.xlsx"] == 2


def test_list_missing_root_raises(spark, tmp_path):
    with pytest.raises(Exception):
        list_directory(spark, str(tmp_path / "nothing-here")).collect()


def test_classify_files(spark):
    names = ["may.csv", "summary.xlsx", "june/b 7.csv", "readme.txt", "U.CSV", "x.csv.gz", "dir/"]
    df = spark.createDataFrame([(n,) for n in names], "object_key string")
    got = [(r.object_key, r.kind) for r in classify_files(df).collect()]
    assert got == [("may.csv", "csv"), ("summary.xlsx", "xlsx"), ("june/b 7.csv", "csv")]


def _listing(spark, rows):
    return spark.createDataFrame(
        rows, "object_key string, size_bytes bigint, last_modified timestamp_ntz, etag string, "
        "storage_class string, first_line string"
    )


def test_list_empty_folder_gives_no_rows(spark, tmp_path):
    empty = tmp_path / "empty-bucket"
    empty.mkdir()
    assert list_directory(spark, str(empty)).count() == 0


def test_command_line_runs_the_folder_job(spark, tmp_path, capsys):
    from curata.__main__ import main

    root = str(tmp_path / "bucket")
    _write(f"{root}/in/a.csv", HEADER + _line("c1", "1", "100") + _line("c2", "2", "85"))
    keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        main(["--bucket", root, "--database", "cli_db", "--job-name", "cli-test"])
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert "flats" in capsys.readouterr().out
    assert spark.table("cli_db.flats").count() == 2
