-- d01_improvised_dwelling: reference statement (DuckDB) over the input tables registered as views.
WITH fam AS (SELECT DISTINCT family_id, area_type, dwelling_type, wall_material, floor_material, address_extra, n_persons, n_bedrooms, n_rooms, n_families, rent, income, has_bathroom, has_piped_water, sewage, water_supply, lighting, refuse FROM registry_persons),
fam_units AS (SELECT *, 'ID0' AS unit_kind FROM fam),
terms AS (
    SELECT *, CASE WHEN n_bedrooms <> 0 THEN CAST(n_persons AS DOUBLE) / n_bedrooms WHEN n_bedrooms = 0 AND n_persons > 0 THEN CAST('inf' AS DOUBLE) WHEN n_bedrooms = 0 AND n_persons < 0 THEN CAST('-inf' AS DOUBLE) END AS density,
        CASE WHEN income <> 0 THEN CAST(rent AS DOUBLE) / income WHEN income = 0 AND rent > 0 THEN CAST('inf' AS DOUBLE) WHEN income = 0 AND rent < 0 THEN CAST('-inf' AS DOUBLE) END AS burden,
        regexp_matches(address_extra, 'AP|ANDAR|PAVIMENTO|BL|TORRE|PREDIO|FUNDO|FRENTE|CIMA|BAIXO|SUPERIOR|INFERIOR|TERREA|DIREITA|ESQUERDA|MEIO|EDICULA|PRINCIPAL|PORAO|BAR|GARAGEM|TRAILER|BARRACO|CDHU') AS shared_lot
    FROM fam_units
),
iind AS (SELECT *, CASE WHEN density >= 3 THEN 'Inadequado' WHEN density < 3 THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i01, CASE WHEN has_bathroom = 'Não' THEN 'Inadequado' WHEN has_bathroom = 'Sim' THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i02, CASE WHEN floor_material IN ('Terra', 'Madeira aproveitada') THEN 'Inadequado' WHEN floor_material IN ('Cerâmica, lajota ou pedra', 'Cimento', 'Madeira aparelhada', 'Carpete', 'Outro material') THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i03, CASE WHEN area_type = 'Urbanas' AND has_piped_water = 'Não' THEN 'Inadequado' WHEN area_type = 'Urbanas' AND has_piped_water = 'Sim' THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i04, CASE WHEN sewage IN ('Fossa rudimentar', 'Vala a céu aberto', 'Direto para um rio, lago ou mar', 'Outra forma') THEN 'Inadequado' WHEN sewage IN ('Rede coletora de esgoto', 'Fossa séptica') THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i05, CASE WHEN area_type = 'Urbanas' AND water_supply IN ('Poço ou nascente', 'Cisterna', 'Outra forma') THEN 'Inadequado' WHEN area_type = 'Urbanas' AND water_supply IN ('Rede geral de distribuição') THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i06, CASE WHEN lighting IN ('Elétrica sem medidor', 'Óleo, querosene ou gás', 'Vela', 'Outra forma') THEN 'Inadequado' WHEN lighting IN ('Elétrica com medidor próprio', 'Elétrica com medidor comunitário') THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i07, CASE WHEN area_type = 'Urbanas' AND refuse IN ('É queimado ou enterrado na propriedade', 'É jogado em terreno baldio ou logradouro', 'É jogado em rio ou mar', 'Tem outro destino') THEN 'Inadequado' WHEN area_type = 'Urbanas' AND refuse IN ('É coletado diretamente', 'É coletado indiretamente') THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i08, CASE WHEN burden >= 0.3 THEN 'Inadequado' WHEN burden < 0.3 THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i09 FROM terms),
scored0 AS (SELECT *, CASE WHEN dwelling_type IN ('Particular improvisado') THEN 'Inadequado' WHEN dwelling_type IN ('Particular permanente', 'Coletivo') THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS d01, CASE WHEN wall_material IN ('Taipa não revestida', 'Madeira aproveitada', 'Palha', 'Outro Material') THEN 'Inadequado' WHEN wall_material IN ('Alvenaria/tijolo sem revestimento', 'Alvenaria/tijolo com revestimento', 'Madeira aparelhada', 'Taipa revestida') THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS d02, CASE WHEN density >= 3 AND shared_lot THEN 'Inadequado' WHEN density >= 3 AND NOT shared_lot THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS d03, CASE WHEN unit_kind IN ('ID1', 'ID2', 'ID3') THEN 'Inadequado' ELSE 'Sem Dados ou Não Aplicável' END AS d04, CASE WHEN rent > 0 AND (i01 = 'Inadequado' OR i02 = 'Inadequado' OR i03 = 'Inadequado' OR i04 = 'Inadequado') THEN 'Inadequado' WHEN rent > 0 AND i01 = 'Adequado' AND i02 = 'Adequado' AND i03 = 'Adequado' AND i04 = 'Adequado' THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS d05, CASE WHEN n_rooms <= 1 THEN 'Inadequado' WHEN n_rooms > 1 THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS d06, CASE WHEN unit_kind = 'ID7' THEN 'Inadequado' ELSE 'Sem Dados ou Não Aplicável' END AS d07 FROM iind)
SELECT family_id, dwelling_type, d01 AS state FROM scored0
