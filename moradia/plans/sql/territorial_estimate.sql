-- territorial_estimate: reference statement (DuckDB) over the input tables registered as views.
SELECT
    CASE WHEN count(*) FILTER (WHERE dwellings IS NULL OR removal_pct IS NULL) = 0
         THEN CAST(coalesce(sum(ceil(dwellings * removal_pct / 100)), 0) AS BIGINT) END AS deficit,
    CASE WHEN count(*) FILTER (WHERE dwellings IS NULL OR removal_pct IS NULL) = 0
         THEN CAST(coalesce(sum(dwellings - ceil(dwellings * removal_pct / 100)), 0) AS BIGINT) END AS inadequacy
FROM settlement_outlines
