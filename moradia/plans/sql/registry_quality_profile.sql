-- registry_quality_profile: reference statement (DuckDB) over the input tables registered as views.
SELECT 'area_type' AS column_name, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE area_type IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE area_type IS NOT NULL AND area_type NOT IN ('Urbanas', 'Rurais')) AS BIGINT) AS unknown FROM registry_persons
UNION ALL
SELECT 'dwelling_type' AS column_name, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE dwelling_type IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE dwelling_type IS NOT NULL AND dwelling_type NOT IN ('Particular improvisado', 'Particular permanente', 'Coletivo')) AS BIGINT) AS unknown FROM registry_persons
UNION ALL
SELECT 'wall_material' AS column_name, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE wall_material IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE wall_material IS NOT NULL AND wall_material NOT IN ('Taipa não revestida', 'Madeira aproveitada', 'Palha', 'Outro Material', 'Alvenaria/tijolo sem revestimento', 'Alvenaria/tijolo com revestimento', 'Madeira aparelhada', 'Taipa revestida')) AS BIGINT) AS unknown FROM registry_persons
UNION ALL
SELECT 'floor_material' AS column_name, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE floor_material IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE floor_material IS NOT NULL AND floor_material NOT IN ('Terra', 'Madeira aproveitada', 'Cerâmica, lajota ou pedra', 'Cimento', 'Madeira aparelhada', 'Carpete', 'Outro material')) AS BIGINT) AS unknown FROM registry_persons
UNION ALL
SELECT 'has_bathroom' AS column_name, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE has_bathroom IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE has_bathroom IS NOT NULL AND has_bathroom NOT IN ('Sim', 'Não')) AS BIGINT) AS unknown FROM registry_persons
UNION ALL
SELECT 'has_piped_water' AS column_name, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE has_piped_water IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE has_piped_water IS NOT NULL AND has_piped_water NOT IN ('Sim', 'Não')) AS BIGINT) AS unknown FROM registry_persons
UNION ALL
SELECT 'sewage' AS column_name, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE sewage IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE sewage IS NOT NULL AND sewage NOT IN ('Fossa rudimentar', 'Vala a céu aberto', 'Direto para um rio, lago ou mar', 'Outra forma', 'Rede coletora de esgoto', 'Fossa séptica')) AS BIGINT) AS unknown FROM registry_persons
UNION ALL
SELECT 'water_supply' AS column_name, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE water_supply IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE water_supply IS NOT NULL AND water_supply NOT IN ('Poço ou nascente', 'Cisterna', 'Outra forma', 'Rede geral de distribuição')) AS BIGINT) AS unknown FROM registry_persons
UNION ALL
SELECT 'lighting' AS column_name, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE lighting IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE lighting IS NOT NULL AND lighting NOT IN ('Elétrica sem medidor', 'Óleo, querosene ou gás', 'Vela', 'Outra forma', 'Elétrica com medidor próprio', 'Elétrica com medidor comunitário')) AS BIGINT) AS unknown FROM registry_persons
UNION ALL
SELECT 'refuse' AS column_name, CAST(count(*) AS BIGINT) AS "rows", CAST(count(*) FILTER (WHERE refuse IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE refuse IS NOT NULL AND refuse NOT IN ('É queimado ou enterrado na propriedade', 'É jogado em terreno baldio ou logradouro', 'É jogado em rio ou mar', 'Tem outro destino', 'É coletado diretamente', 'É coletado indiretamente')) AS BIGINT) AS unknown FROM registry_persons
