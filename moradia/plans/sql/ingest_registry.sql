-- ingest_registry: reference statement (DuckDB) over the input tables registered as views.
SELECT * FROM registry_persons
