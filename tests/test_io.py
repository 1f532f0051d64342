"""Regional CSV, per-settlement folders and spatial Parquet round trips."""

from collections import Counter

import pytest

from moradia.sources.regional_csv import read_partitioned_csv, read_regional_csv, write_partitioned_csv, write_regional_csv

SCHEMA = "settlement string, dwellings bigint, removal_pct double, removals bigint"
ROWS = [
    ("Núcleo Ação", 12, 33.3, 4),
    ("Vila Nova ", 7, 0.125, 1),
    ("A/B; \"C\"", None, None, None),
    ("  Leading", 3, 1e-7, -2),
    ("Two\nlines", 5, 50.0, 3),
]


def test_regional_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = f"{scratch}/report"
    write_regional_csv(df, path)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(__import__("glob").glob(f"{path}/*.csv")))
    assert "33,3" in text and ";" in text and "NA" in text
    back = read_regional_csv(spark, path, df.schema)
    assert Counter(tuple(r) for r in back.collect()) == Counter(ROWS)


def test_partitioned_round_trip(spark, scratch):
    rows = [(name, code, n) for name, *_ in ROWS for code, n in (("D01", 1), ("I00", -3))]
    df = spark.createDataFrame(rows, "settlement string, code string, inadequate bigint")
    path = f"{scratch}/by_settlement"
    write_partitioned_csv(df, path, "settlement")
    back = read_partitioned_csv(spark, path, df.schema, "settlement").select(*df.columns)
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)


class _Context:
    def __init__(self, master):
        self.master = master

    def getCheckpointDir(self):
        return None


class _Conf:
    def get(self, key, default=None):
        return default


class _Session:
    """A stand-in session with no checkpoint folder set."""

    def __init__(self, master):
        self.sparkContext = _Context(master)
        self.conf = _Conf()


def test_cluster_session_without_checkpoint_dir_is_refused():
    from moradia.config import checkpoint_root

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("spark://cluster:7077"))


def test_checkpoint_root_follows_the_session_setting(spark):
    from moradia.config import checkpoint_root, run_folder

    root = checkpoint_root(spark)
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first.startswith(root) and second.startswith(root) and first != second


def test_text_that_reads_like_a_missing_value(spark, scratch):
    rows = spark.createDataFrame([("NA", 1), (None, 2), ("\\NA", 3), ("NAN", 4), ("na", 5)], "name string, n int")
    write_regional_csv(rows, f"{scratch}/out")
    found = read_regional_csv(spark, f"{scratch}/out", rows.schema)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == sorted(map(tuple, rows.collect()), key=lambda r: r[1])
