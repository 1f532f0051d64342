-- registry_update_lag: reference statement (DuckDB) over the input tables registered as views.
SELECT source_file,
       count(*) AS rows,
       count(*) FILTER (WHERE updated_at >= TIMESTAMP '2020-09-01 00:00:00') AS late_rows,
       count(DISTINCT family_id) FILTER (WHERE updated_at >= TIMESTAMP '2020-09-01 00:00:00') AS late_families,
       min(updated_at) FILTER (WHERE updated_at >= TIMESTAMP '2020-09-01 00:00:00') AS first_late_update,
       max(updated_at) AS last_update
FROM registry_persons
GROUP BY source_file
