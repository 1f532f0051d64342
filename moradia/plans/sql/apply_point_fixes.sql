-- apply_point_fixes: reference statement (DuckDB) over the input tables registered as views.
WITH geo AS (SELECT CASE WHEN TRY_CAST(trim(family_code) AS DOUBLE) = floor(TRY_CAST(trim(family_code) AS DOUBLE)) AND TRY_CAST(trim(family_code) AS DOUBLE) BETWEEN -9.2e18 AND 9.2e18 THEN CAST(TRY_CAST(trim(family_code) AS DOUBLE) AS BIGINT) END AS family_id, geometry.x AS x, geometry.y AS y, 'geocode' AS source FROM family_points),
corrected AS (
    SELECT * FROM geo g WHERE NOT EXISTS (SELECT 1 FROM point_fixes f WHERE f.family_id IS NOT DISTINCT FROM g.family_id)
    UNION ALL SELECT family_id, lon AS x, lat AS y, 'fix' AS source FROM point_fixes
)
SELECT * FROM corrected
