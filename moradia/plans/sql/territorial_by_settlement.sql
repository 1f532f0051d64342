-- territorial_by_settlement: reference statement (DuckDB) over the input tables registered as views.
SELECT settlement, dwellings, removal_pct, CAST(ceil(dwellings * removal_pct / 100) AS BIGINT) AS removals,
    dwellings - CAST(ceil(dwellings * removal_pct / 100) AS BIGINT) AS remaining
FROM settlement_outlines
