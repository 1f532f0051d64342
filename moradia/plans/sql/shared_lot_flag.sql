-- shared_lot_flag: reference statement (DuckDB) over the input tables registered as views.
WITH fam AS (SELECT DISTINCT family_id, area_type, dwelling_type, wall_material, floor_material, address_extra, n_persons, n_bedrooms, n_rooms, n_families, rent, income, has_bathroom, has_piped_water, sewage, water_supply, lighting, refuse FROM registry_persons)
SELECT family_id, address_extra, regexp_matches(address_extra, 'AP|ANDAR|PAVIMENTO|BL|TORRE|PREDIO|FUNDO|FRENTE|CIMA|BAIXO|SUPERIOR|INFERIOR|TERREA|DIREITA|ESQUERDA|MEIO|EDICULA|PRINCIPAL|PORAO|BAR|GARAGEM|TRAILER|BARRACO|CDHU') AS shared_lot FROM fam
