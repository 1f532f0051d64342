-- homeless_units: reference statement (DuckDB) over the input tables registered as views.
SELECT DISTINCT family_id, 'ID7' AS unit_kind FROM registry_persons WHERE homeless = 1
