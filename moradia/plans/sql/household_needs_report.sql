-- household_needs_report: reference statement (DuckDB) over the input tables registered as views.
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
),
terms AS (
    SELECT *, CASE WHEN n_bedrooms <> 0 THEN CAST(n_persons AS DOUBLE) / n_bedrooms WHEN n_bedrooms = 0 AND n_persons > 0 THEN CAST('inf' AS DOUBLE) WHEN n_bedrooms = 0 AND n_persons < 0 THEN CAST('-inf' AS DOUBLE) END AS density,
        CASE WHEN income <> 0 THEN CAST(rent AS DOUBLE) / income WHEN income = 0 AND rent > 0 THEN CAST('inf' AS DOUBLE) WHEN income = 0 AND rent < 0 THEN CAST('-inf' AS DOUBLE) END AS burden,
        regexp_matches(address_extra, 'AP|ANDAR|PAVIMENTO|BL|TORRE|PREDIO|FUNDO|FRENTE|CIMA|BAIXO|SUPERIOR|INFERIOR|TERREA|DIREITA|ESQUERDA|MEIO|EDICULA|PRINCIPAL|PORAO|BAR|GARAGEM|TRAILER|BARRACO|CDHU') AS shared_lot
    FROM units
),
iind AS (SELECT *, CASE WHEN density >= 3 THEN 'Inadequado' WHEN density < 3 THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i01, CASE WHEN has_bathroom = 'Não' THEN 'Inadequado' WHEN has_bathroom = 'Sim' THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i02, CASE WHEN floor_material IN ('Terra', 'Madeira aproveitada') THEN 'Inadequado' WHEN floor_material IN ('Cerâmica, lajota ou pedra', 'Cimento', 'Madeira aparelhada', 'Carpete', 'Outro material') THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i03, CASE WHEN area_type = 'Urbanas' AND has_piped_water = 'Não' THEN 'Inadequado' WHEN area_type = 'Urbanas' AND has_piped_water = 'Sim' THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i04, CASE WHEN sewage IN ('Fossa rudimentar', 'Vala a céu aberto', 'Direto para um rio, lago ou mar', 'Outra forma') THEN 'Inadequado' WHEN sewage IN ('Rede coletora de esgoto', 'Fossa séptica') THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i05, CASE WHEN area_type = 'Urbanas' AND water_supply IN ('Poço ou nascente', 'Cisterna', 'Outra forma') THEN 'Inadequado' WHEN area_type = 'Urbanas' AND water_supply IN ('Rede geral de distribuição') THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i06, CASE WHEN lighting IN ('Elétrica sem medidor', 'Óleo, querosene ou gás', 'Vela', 'Outra forma') THEN 'Inadequado' WHEN lighting IN ('Elétrica com medidor próprio', 'Elétrica com medidor comunitário') THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i07, CASE WHEN area_type = 'Urbanas' AND refuse IN ('É queimado ou enterrado na propriedade', 'É jogado em terreno baldio ou logradouro', 'É jogado em rio ou mar', 'Tem outro destino') THEN 'Inadequado' WHEN area_type = 'Urbanas' AND refuse IN ('É coletado diretamente', 'É coletado indiretamente') THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i08, CASE WHEN burden >= 0.3 THEN 'Inadequado' WHEN burden < 0.3 THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS i09 FROM terms),
scored0 AS (SELECT *, CASE WHEN dwelling_type IN ('Particular improvisado') THEN 'Inadequado' WHEN dwelling_type IN ('Particular permanente', 'Coletivo') THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS d01, CASE WHEN wall_material IN ('Taipa não revestida', 'Madeira aproveitada', 'Palha', 'Outro Material') THEN 'Inadequado' WHEN wall_material IN ('Alvenaria/tijolo sem revestimento', 'Alvenaria/tijolo com revestimento', 'Madeira aparelhada', 'Taipa revestida') THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS d02, CASE WHEN density >= 3 AND shared_lot THEN 'Inadequado' WHEN density >= 3 AND NOT shared_lot THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS d03, CASE WHEN unit_kind IN ('ID1', 'ID2', 'ID3') THEN 'Inadequado' ELSE 'Sem Dados ou Não Aplicável' END AS d04, CASE WHEN rent > 0 AND (i01 = 'Inadequado' OR i02 = 'Inadequado' OR i03 = 'Inadequado' OR i04 = 'Inadequado') THEN 'Inadequado' WHEN rent > 0 AND i01 = 'Adequado' AND i02 = 'Adequado' AND i03 = 'Adequado' AND i04 = 'Adequado' THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS d05, CASE WHEN n_rooms <= 1 THEN 'Inadequado' WHEN n_rooms > 1 THEN 'Adequado' ELSE 'Sem Dados ou Não Aplicável' END AS d06, CASE WHEN unit_kind = 'ID7' THEN 'Inadequado' ELSE 'Sem Dados ou Não Aplicável' END AS d07 FROM iind),
scored AS (
    SELECT unit_id, family_id, unit_kind, coalesce(area_type, 'Sem Dados ou Não Aplicável') AS area_type, d01, d02, d03, d04, d05, d06, d07, i01, i02, i03, i04, i05, i06, i07, i08, i09,
        CASE WHEN d01 = 'Inadequado' OR d02 = 'Inadequado' OR d03 = 'Inadequado' OR d04 = 'Inadequado' OR d05 = 'Inadequado' OR d06 = 'Inadequado' OR d07 = 'Inadequado' THEN 'Inadequado' ELSE 'Adequado' END AS deficit,
        CASE WHEN i01 = 'Inadequado' OR i02 = 'Inadequado' OR i03 = 'Inadequado' OR i04 = 'Inadequado' OR i05 = 'Inadequado' OR i06 = 'Inadequado' OR i07 = 'Inadequado' OR i08 = 'Inadequado' OR i09 = 'Inadequado' THEN 'Inadequado' ELSE 'Adequado' END AS inadequacy
    FROM scored0
),
scored_units AS (
    SELECT *, CASE WHEN deficit = 'Inadequado' THEN 'Déficit' WHEN inadequacy = 'Inadequado' THEN 'Inadequação' ELSE 'Adequado' END AS need_class
    FROM scored
),
labels(code, component) AS (VALUES ('Déficit', 'Total Déficit'), ('Inadequação', 'Total Inadequação'), ('D00', 'Domicílios em assentamentos precários com previsão de remoção'), ('D01', 'Domicílio Improvisado'), ('D02', 'Material de Parede Inadequado'), ('D03', 'Densidade Excessiva em Apartamento ou Lote Condominial'), ('D04', 'Coabitação'), ('D05', 'Aluguel com Inadequações'), ('D06', 'Moradia em Cômodo'), ('D07', 'Famílias em Situação de Rua'), ('I00', 'Domicílios em assentamentos precários sem previsão de remoção'), ('I01', 'Densidade Excessiva'), ('I02', 'Ausência de Banheiro'), ('I03', 'Material do Piso'), ('I04', 'Água Canalizada (Urbano)'), ('I05', 'Esgotamento Sanitário'), ('I06', 'Abastecimento de Água por Rede Pública (Urbano)'), ('I07', 'Energia Elétrica'), ('I08', 'Coleta de Lixo (Urbano)'), ('I09', 'Ônus Excessivo com Aluguel')),
long AS (UNPIVOT (SELECT unit_id, need_class, d01, d02, d03, d04, d05, d06, d07, i01, i02, i03, i04, i05, i06, i07, i08, i09 FROM scored_units) ON d01, d02, d03, d04, d05, d06, d07, i01, i02, i03, i04, i05, i06, i07, i08, i09 INTO NAME code VALUE state),
nunits AS (SELECT count(*) AS units, count(*) FILTER (WHERE need_class = 'Déficit') AS deficit_units FROM scored_units),
dcounts AS (
    SELECT upper(code) AS code, count(*) FILTER (WHERE state = 'Inadequado') AS bad, count(*) FILTER (WHERE state = 'Adequado') AS ok,
        count(*) FILTER (WHERE state = 'Sem Dados ou Não Aplicável') AS nd, 'D' AS section
    FROM long WHERE code LIKE 'd%' GROUP BY code
),
icounts AS (
    SELECT upper(code) AS code, count(*) FILTER (WHERE state = 'Inadequado' AND need_class <> 'Déficit') AS bad,
        count(*) FILTER (WHERE state = 'Adequado' AND need_class <> 'Déficit') AS ok,
        count(*) FILTER (WHERE state = 'Sem Dados ou Não Aplicável' AND need_class <> 'Déficit') + (SELECT deficit_units FROM nunits) AS nd, 'I' AS section
    FROM long WHERE code LIKE 'i%' GROUP BY code
),
totals AS (
    SELECT 'Déficit' AS code, count(*) FILTER (WHERE deficit = 'Inadequado') AS bad, count(*) FILTER (WHERE deficit <> 'Inadequado') AS ok, 0 AS nd, 'D' AS section FROM scored_units
    UNION ALL
    SELECT 'Inadequação', count(*) FILTER (WHERE need_class <> 'Déficit' AND inadequacy = 'Inadequado'),
        count(*) FILTER (WHERE need_class <> 'Déficit' AND inadequacy = 'Adequado'), count(*) FILTER (WHERE need_class = 'Déficit'), 'I' FROM scored_units
),
allrows AS (SELECT * FROM dcounts UNION ALL SELECT * FROM icounts UNION ALL SELECT * FROM totals),
sect AS (SELECT section, bad AS total FROM totals)
SELECT a.code, l.component, CAST(a.bad AS BIGINT) AS inadequate, CASE WHEN s.total <> 0 THEN CAST(((a.bad) * 1000 // (s.total)) + CASE WHEN 2 * ((a.bad) * 1000 - ((a.bad) * 1000 // (s.total)) * (s.total)) > (s.total) OR (2 * ((a.bad) * 1000 - ((a.bad) * 1000 // (s.total)) * (s.total)) = (s.total) AND ((a.bad) * 1000 // (s.total)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 1000.0 END AS share,
    CAST(a.ok AS BIGINT) AS adequate, CAST(a.nd AS BIGINT) AS no_data
FROM allrows a JOIN sect s USING (section) JOIN labels l USING (code)
