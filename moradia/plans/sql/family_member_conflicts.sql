-- family_member_conflicts: reference statement (DuckDB) over the input tables registered as views.
WITH fam AS (SELECT DISTINCT family_id, area_type, dwelling_type, wall_material, floor_material, address_extra, n_persons, n_bedrooms, n_rooms, n_families, rent, income, has_bathroom, has_piped_water, sewage, water_supply, lighting, refuse FROM registry_persons)
SELECT family_id, count(*) AS variants FROM fam GROUP BY family_id HAVING count(*) >= 2
