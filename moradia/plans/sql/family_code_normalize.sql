-- family_code_normalize: reference statement (DuckDB) over the input tables registered as views.
SELECT point_id, family_code, CASE WHEN TRY_CAST(trim(family_code) AS DOUBLE) = floor(TRY_CAST(trim(family_code) AS DOUBLE)) AND TRY_CAST(trim(family_code) AS DOUBLE) BETWEEN -9.2e18 AND 9.2e18 THEN CAST(TRY_CAST(trim(family_code) AS DOUBLE) AS BIGINT) END AS family_id FROM family_points
