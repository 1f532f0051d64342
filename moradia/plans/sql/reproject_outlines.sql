-- reproject_outlines: reference statement (DuckDB) over the input tables registered as views.
WITH outl AS (SELECT row_number() OVER () AS oid, settlement, dwellings, removal_pct, geometry FROM settlement_outlines),
parts AS (SELECT oid, settlement, UNNEST(geometry) AS rings, generate_subscripts(geometry, 1) - 1 AS part FROM outl),
rings AS (SELECT oid, settlement, part, UNNEST(rings) AS verts, generate_subscripts(rings, 1) - 1 AS ring FROM parts),
vs AS (SELECT oid, settlement, part, ring, len(verts) AS n, UNNEST(verts) AS v, generate_subscripts(verts, 1) - 1 AS vertex FROM rings),
pj1 AS (SELECT oid, settlement, part, ring, n, vertex, (v.y - 10000000.0) / 6364902.16611274 AS xi, (v.x - 500000.0) / 6364902.16611274 AS eta FROM vs),
pj2 AS (SELECT oid, settlement, part, ring, n, vertex, xi - 0.000837732168164144 * sin(2 * xi) * cosh(2 * eta) - 5.905869626082731e-08 * sin(4 * xi) * cosh(4 * eta) - 1.6734889049883464e-10 * sin(6 * xi) * cosh(6 * eta) - 2.1677378055967573e-13 * sin(8 * xi) * cosh(8 * eta) AS xi_p, eta - 0.000837732168164144 * cos(2 * xi) * sinh(2 * eta) - 5.905869626082731e-08 * cos(4 * xi) * sinh(4 * eta) - 1.6734889049883464e-10 * cos(6 * xi) * sinh(6 * eta) - 2.1677378055967573e-13 * cos(8 * xi) * sinh(8 * eta) AS eta_p FROM pj1),
pj3 AS (SELECT oid, settlement, part, ring, n, vertex, asin(sin(xi_p) / cosh(eta_p)) AS chi, atan2(sinh(eta_p), cos(xi_p)) AS lam FROM pj2),
pj4 AS (SELECT oid, settlement, part, ring, n, vertex, -45.0 + degrees(lam) AS lon, degrees(chi + 0.0033565514855966932 * sin(2 * chi) + 6.571873148458866e-06 * sin(4 * chi) + 1.7646564264542834e-08 * sin(6 * chi) + 5.400482187759887e-11 * sin(8 * chi)) AS lat FROM pj3)
SELECT settlement, CAST(part AS INTEGER) AS part, CAST(ring AS INTEGER) AS ring, CAST(vertex AS INTEGER) AS vertex, lon, lat FROM pj4
