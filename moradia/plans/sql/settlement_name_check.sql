-- settlement_name_check: reference statement (DuckDB) over the input tables registered as views.
WITH names AS (SELECT settlement, count(*) AS n FROM settlement_outlines GROUP BY settlement)
SELECT 'repeated' AS problem, settlement, CAST(n AS BIGINT) AS n FROM names WHERE settlement IS NOT NULL AND n >= 2
UNION ALL SELECT 'null', settlement, n FROM names WHERE settlement IS NULL
UNION ALL SELECT 'blank_edges', settlement, n FROM names WHERE settlement IS NOT NULL AND settlement <> regexp_replace(settlement, '^\s+|\s+$', '', 'g')
UNION ALL SELECT 'case_clash', settlement, n FROM names a
    WHERE settlement IS NOT NULL AND (SELECT count(*) FROM names b WHERE b.settlement IS NOT NULL AND upper(b.settlement) = upper(a.settlement)) >= 2
