-- duplicate_person_rows: reference statement (DuckDB) over the input tables registered as views.
SELECT person_id, family_id, source_file, count(*) AS copies FROM registry_persons
GROUP BY person_id, family_id, updated_at, source_file, area_type, dwelling_type, wall_material, floor_material, address_extra, n_persons, n_bedrooms, n_rooms, n_families, rent, income, has_bathroom, has_piped_water, sewage, water_supply, lighting, refuse, homeless HAVING count(*) >= 2
