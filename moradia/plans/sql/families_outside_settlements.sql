-- families_outside_settlements: reference statement (DuckDB) over the input tables registered as views.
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
outl AS (SELECT row_number() OVER () AS oid, settlement, dwellings, removal_pct, geometry FROM settlement_outlines),
parts AS (SELECT oid, settlement, UNNEST(geometry) AS rings, generate_subscripts(geometry, 1) - 1 AS part FROM outl),
rings AS (SELECT oid, settlement, part, UNNEST(rings) AS verts, generate_subscripts(rings, 1) - 1 AS ring FROM parts),
vs AS (SELECT oid, settlement, part, ring, len(verts) AS n, UNNEST(verts) AS v, generate_subscripts(verts, 1) - 1 AS vertex FROM rings),
pj1 AS (SELECT oid, settlement, part, ring, n, vertex, (v.y - 10000000.0) / 6364902.16611274 AS xi, (v.x - 500000.0) / 6364902.16611274 AS eta FROM vs),
pj2 AS (SELECT oid, settlement, part, ring, n, vertex, xi - 0.000837732168164144 * sin(2 * xi) * cosh(2 * eta) - 5.905869626082731e-08 * sin(4 * xi) * cosh(4 * eta) - 1.6734889049883464e-10 * sin(6 * xi) * cosh(6 * eta) - 2.1677378055967573e-13 * sin(8 * xi) * cosh(8 * eta) AS xi_p, eta - 0.000837732168164144 * cos(2 * xi) * sinh(2 * eta) - 5.905869626082731e-08 * cos(4 * xi) * sinh(4 * eta) - 1.6734889049883464e-10 * cos(6 * xi) * sinh(6 * eta) - 2.1677378055967573e-13 * cos(8 * xi) * sinh(8 * eta) AS eta_p FROM pj1),
pj3 AS (SELECT oid, settlement, part, ring, n, vertex, asin(sin(xi_p) / cosh(eta_p)) AS chi, atan2(sinh(eta_p), cos(xi_p)) AS lam FROM pj2),
pj4 AS (SELECT oid, settlement, part, ring, n, vertex, -45.0 + degrees(lam) AS lon, degrees(chi + 0.0033565514855966932 * sin(2 * chi) + 6.571873148458866e-06 * sin(4 * chi) + 1.7646564264542834e-08 * sin(6 * chi) + 5.400482187759887e-11 * sin(8 * chi)) AS lat FROM pj3),
edges AS (
    SELECT a.oid, a.part, a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2
    FROM pj4 a JOIN pj4 b ON a.oid = b.oid AND a.part = b.part AND a.ring = b.ring AND b.vertex = (a.vertex + 1) % a.n
),
geo AS (SELECT CASE WHEN TRY_CAST(trim(family_code) AS DOUBLE) = floor(TRY_CAST(trim(family_code) AS DOUBLE)) AND TRY_CAST(trim(family_code) AS DOUBLE) BETWEEN -9.2e18 AND 9.2e18 THEN CAST(TRY_CAST(trim(family_code) AS DOUBLE) AS BIGINT) END AS family_id, geometry.x AS x, geometry.y AS y, 'geocode' AS source FROM family_points),
corrected AS (
    SELECT * FROM geo g WHERE NOT EXISTS (SELECT 1 FROM point_fixes f WHERE f.family_id IS NOT DISTINCT FROM g.family_id)
    UNION ALL SELECT family_id, lon AS x, lat AS y, 'fix' AS source FROM point_fixes
),
pts AS (SELECT row_number() OVER () AS pid, * FROM corrected WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
cand AS (
    SELECT p.pid, e.oid, e.part,
        CASE WHEN ((e.y1 > p.y) <> (e.y2 > p.y)) AND (((e.x2 - e.x1) * (p.y - e.y1) - (p.x - e.x1) * (e.y2 - e.y1) > 0) = (e.y2 > e.y1)) THEN 1 ELSE 0 END AS crossing,
        ((e.x2 - e.x1) * (p.y - e.y1) - (p.x - e.x1) * (e.y2 - e.y1) = 0) AND p.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) AS on_edge
    FROM pts p JOIN edges e ON p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
),
per_part AS (SELECT pid, oid, part, sum(crossing) % 2 = 1 OR bool_or(on_edge) AS inside FROM cand GROUP BY pid, oid, part),
contained AS (SELECT DISTINCT pid, oid FROM per_part WHERE inside),
pairs AS (
    SELECT p.pid, p.family_id, p.x, p.y, p.source, o.oid, o.settlement, o.dwellings, o.removal_pct
    FROM contained c JOIN pts p ON p.pid = c.pid JOIN outl o ON o.oid = c.oid
),
inside_fams AS (SELECT DISTINCT family_id FROM pairs),
placements AS (
    SELECT family_id, x, y, source, 'Dentro' AS location, settlement, dwellings, removal_pct, oid FROM pairs
    UNION ALL
    SELECT c.family_id, c.x, c.y, c.source, 'Fora', NULL, NULL, NULL, NULL FROM corrected c
    WHERE NOT EXISTS (SELECT 1 FROM inside_fams f WHERE f.family_id IS NOT DISTINCT FROM c.family_id)
),
located AS (
    SELECT coalesce(u.family_id, pl.family_id) AS family_id, u.unit_id, u.unit_kind, u.need_class, u.d01, u.d02, u.d03, u.d04, u.d05, u.d06, u.d07, u.i01, u.i02, u.i03, u.i04, u.i05, u.i06, u.i07, u.i08, u.i09,
        pl.x, pl.y, pl.source AS point_source, coalesce(pl.location, 'Fora') AS location, pl.settlement, pl.dwellings, pl.removal_pct, pl.oid
    FROM scored_units u FULL OUTER JOIN placements pl ON u.family_id IS NOT DISTINCT FROM pl.family_id
),
placed AS (
    SELECT *, CASE WHEN location = 'Fora' THEN
        CASE WHEN need_class = 'Déficit' THEN '1 - Provisão de Moradias'
             WHEN i01 = 'Inadequado' OR i02 = 'Inadequado' OR i03 = 'Inadequado' OR i04 = 'Inadequado' THEN '2 - Melhorias Habitacionais'
             WHEN i09 = 'Inadequado' THEN '3 - Políticas de Apoio à Locação'
             WHEN i05 = 'Inadequado' OR i06 = 'Inadequado' OR i07 = 'Inadequado' OR i08 = 'Inadequado' THEN '4 - Melhorias Urbanas' END END AS policy
    FROM located
)
SELECT DISTINCT family_id FROM placed WHERE location = 'Fora'
