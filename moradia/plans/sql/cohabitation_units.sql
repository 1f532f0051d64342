-- cohabitation_units: reference statement (DuckDB) over the input tables registered as views.
WITH fam AS (SELECT DISTINCT family_id, area_type, dwelling_type, wall_material, floor_material, address_extra, n_persons, n_bedrooms, n_rooms, n_families, rent, income, has_bathroom, has_piped_water, sewage, water_supply, lighting, refuse FROM registry_persons),
homeless AS (SELECT DISTINCT family_id FROM registry_persons WHERE homeless = 1),
cohab AS (
    SELECT family_id, 'ID1' AS unit_kind FROM fam WHERE n_families > 1
    UNION ALL SELECT family_id, 'ID2' FROM fam WHERE n_families > 2
    UNION ALL SELECT family_id, 'ID3' FROM fam WHERE n_families > 3
),
units0 AS (
    SELECT family_id, 'ID0' AS unit_kind, area_type, dwelling_type, wall_material, floor_material, address_extra, n_persons, n_bedrooms, n_rooms, n_families, rent, income, has_bathroom, has_piped_water, sewage, water_supply, lighting, refuse FROM fam
    UNION ALL SELECT family_id, 'ID7', CAST(NULL AS VARCHAR) AS area_type, CAST(NULL AS VARCHAR) AS dwelling_type, CAST(NULL AS VARCHAR) AS wall_material, CAST(NULL AS VARCHAR) AS floor_material, CAST(NULL AS VARCHAR) AS address_extra, CAST(NULL AS INTEGER) AS n_persons, CAST(NULL AS INTEGER) AS n_bedrooms, CAST(NULL AS INTEGER) AS n_rooms, CAST(NULL AS INTEGER) AS n_families, CAST(NULL AS DOUBLE) AS rent, CAST(NULL AS DOUBLE) AS income, CAST(NULL AS VARCHAR) AS has_bathroom, CAST(NULL AS VARCHAR) AS has_piped_water, CAST(NULL AS VARCHAR) AS sewage, CAST(NULL AS VARCHAR) AS water_supply, CAST(NULL AS VARCHAR) AS lighting, CAST(NULL AS VARCHAR) AS refuse FROM homeless
    UNION ALL SELECT family_id, unit_kind, CAST(NULL AS VARCHAR) AS area_type, CAST(NULL AS VARCHAR) AS dwelling_type, CAST(NULL AS VARCHAR) AS wall_material, CAST(NULL AS VARCHAR) AS floor_material, CAST(NULL AS VARCHAR) AS address_extra, CAST(NULL AS INTEGER) AS n_persons, CAST(NULL AS INTEGER) AS n_bedrooms, CAST(NULL AS INTEGER) AS n_rooms, CAST(NULL AS INTEGER) AS n_families, CAST(NULL AS DOUBLE) AS rent, CAST(NULL AS DOUBLE) AS income, CAST(NULL AS VARCHAR) AS has_bathroom, CAST(NULL AS VARCHAR) AS has_piped_water, CAST(NULL AS VARCHAR) AS sewage, CAST(NULL AS VARCHAR) AS water_supply, CAST(NULL AS VARCHAR) AS lighting, CAST(NULL AS VARCHAR) AS refuse FROM cohab
),
units AS (
    SELECT CAST(row_number() OVER (ORDER BY
        CASE unit_kind WHEN 'ID0' THEN 0 WHEN 'ID7' THEN 1 WHEN 'ID1' THEN 2 WHEN 'ID2' THEN 3 ELSE 4 END,
        family_id NULLS FIRST, area_type NULLS FIRST, dwelling_type NULLS FIRST, wall_material NULLS FIRST, floor_material NULLS FIRST, address_extra NULLS FIRST, n_persons NULLS FIRST, n_bedrooms NULLS FIRST, n_rooms NULLS FIRST, n_families NULLS FIRST, rent NULLS FIRST, income NULLS FIRST, has_bathroom NULLS FIRST, has_piped_water NULLS FIRST, sewage NULLS FIRST, water_supply NULLS FIRST, lighting NULLS FIRST, refuse NULLS FIRST) AS BIGINT) AS unit_id, *
    FROM units0
)
SELECT family_id, unit_kind FROM cohab
