-- placement_by_match_quality: reference statement (DuckDB) over the input tables registered as views.
WITH outl AS (SELECT row_number() OVER () AS oid, settlement, dwellings, removal_pct, geometry FROM settlement_outlines),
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
geo AS (SELECT CASE WHEN TRY_CAST(trim(family_code) AS DOUBLE) = floor(TRY_CAST(trim(family_code) AS DOUBLE)) AND TRY_CAST(trim(family_code) AS DOUBLE) BETWEEN -9.2e18 AND 9.2e18 THEN CAST(TRY_CAST(trim(family_code) AS DOUBLE) AS BIGINT) END AS family_id, geometry.x AS x, geometry.y AS y, 'geocode' AS source, match_quality FROM family_points),
corrected AS (
    SELECT * FROM geo g WHERE NOT EXISTS (SELECT 1 FROM point_fixes f WHERE f.family_id IS NOT DISTINCT FROM g.family_id)
    UNION ALL SELECT family_id, lon AS x, lat AS y, 'fix' AS source, CAST(NULL AS VARCHAR) AS match_quality FROM point_fixes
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
per_point AS (SELECT p.source, p.match_quality, p.pid, count(*) AS n FROM contained c JOIN pts p ON p.pid = c.pid GROUP BY p.source, p.match_quality, p.pid),
totals AS (SELECT source, match_quality, count(*) AS points FROM corrected GROUP BY source, match_quality),
inside AS (SELECT source, match_quality, count(*) AS inside_points, sum(n) AS pairs FROM per_point GROUP BY source, match_quality)
SELECT t.source, t.match_quality, CAST(t.points AS BIGINT) AS points,
       CAST(coalesce(i.inside_points, 0) AS BIGINT) AS inside_points,
       CAST(coalesce(i.pairs, 0) AS BIGINT) AS containment_pairs,
       CASE WHEN t.points <> 0 THEN CAST((coalesce(i.inside_points, 0) * 1000 // t.points) + CASE WHEN 2 * (coalesce(i.inside_points, 0) * 1000 - (coalesce(i.inside_points, 0) * 1000 // t.points) * t.points) > t.points OR (2 * (coalesce(i.inside_points, 0) * 1000 - (coalesce(i.inside_points, 0) * 1000 // t.points) * t.points) = t.points AND (coalesce(i.inside_points, 0) * 1000 // t.points) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 1000.0 END AS inside_share
FROM totals t LEFT JOIN inside i ON t.source = i.source AND t.match_quality IS NOT DISTINCT FROM i.match_quality
