"""Reference SQL of the queries, for checking them against an independent engine.

Each ``.sql`` file beside the plans states in plain SQL (DuckDB dialect,
tables registered as views under their names) what one query returns.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "plans" / "sql"

# Query name -> SQL file stem, for queries that share a statement.
_ALIASES = {
    "registry_stream_ingest": "ingest_registry",
    "point_fix_stream_apply": "apply_point_fixes",
    "regional_csv_export": "territorial_by_settlement",
    "settlement_reports": "settlement_report",
    "settlement_report_roundtrip": "settlement_report",
}


def oracle_sql_by_query() -> dict[str, str]:
    """Every available reference statement, keyed by query name."""
    out = {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
    for name, stem in _ALIASES.items():
        if stem in out:
            out[name] = out[stem]
    return out
