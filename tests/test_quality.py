"""Registry quality checks on small hand-made person rows (all values made up)."""

from datetime import datetime

from moradia.plans import quality as Q
from moradia.schema import PERSONS


def _persons(spark, rows):
    """Person rows from (person_id, family_id, updated_at, source_file); other columns null."""
    width = len(PERSONS.fields)
    return spark.createDataFrame([tuple(r) + (None,) * (width - 4) for r in rows], PERSONS)


def test_update_lag_counts_rows_at_and_after_the_cutoff(spark):
    rows = [
        (1, 10, datetime(2020, 8, 31, 23, 59, 59), "a.xlsx"),
        (2, 10, datetime(2020, 9, 1, 0, 0, 0), "a.xlsx"),  # exactly at the cut-off: late
        (3, 11, datetime(2020, 9, 3), "a.xlsx"),
        (3, 11, datetime(2020, 9, 3), "a.xlsx"),  # a delivered copy counts again
        (4, None, datetime(2020, 9, 2), "a.xlsx"),  # null family: a late row, no family
        (5, 20, datetime(2016, 1, 4), "b.xlsx"),
        (6, 21, datetime(2019, 12, 31), "b.xlsx"),
    ]
    got = {r["source_file"]: r.asDict() for r in Q.registry_update_lag(_persons(spark, rows)).collect()}
    assert got["a.xlsx"] == dict(
        source_file="a.xlsx",
        rows=5,
        late_rows=4,
        late_families=2,
        first_late_update=datetime(2020, 9, 1),
        last_update=datetime(2020, 9, 3),
    )
    assert got["b.xlsx"] == dict(
        source_file="b.xlsx",
        rows=2,
        late_rows=0,
        late_families=0,
        first_late_update=None,
        last_update=datetime(2019, 12, 31),
    )


def test_update_lag_matches_a_row_by_row_count(spark):
    rows = [(i, i % 7 if i % 5 else None, datetime(2020, 8 + i % 2, 1 + i % 28), f"f{i % 3}.xlsx") for i in range(300)]
    got = {r["source_file"]: (r["rows"], r["late_rows"]) for r in Q.registry_update_lag(_persons(spark, rows)).collect()}
    cutoff = datetime(2020, 9, 1)
    want = {}
    for _, _, ts, f in rows:
        n, late = want.get(f, (0, 0))
        want[f] = (n + 1, late + (ts >= cutoff))
    assert got == want
