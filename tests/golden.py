"""A small hand-made study: 13 families, their points and four settlements.

All families, codes and places are made up for the tests.

Family attributes default to a well-housed urban family; each family changes
a few of them to trigger particular indicators. Settlements are rectangles in
plain longitude/latitude (no reprojection), one of them with a hole.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from moradia.schema import FAMILY_POINTS, PERSONS, POINT_FIXES, SETTLEMENT_OUTLINES

DEFAULT = dict(
    area_type="Urbanas",
    dwelling_type="Particular permanente",
    wall_material="Alvenaria/tijolo com revestimento",
    floor_material="Cimento",
    address_extra="CASA",
    n_persons=2,
    n_bedrooms=1,
    n_rooms=4,
    n_families=1,
    rent=0.0,
    income=1000.0,
    has_bathroom="Sim",
    has_piped_water="Sim",
    sewage="Rede coletora de esgoto",
    water_supply="Rede geral de distribuição",
    lighting="Elétrica com medidor próprio",
    refuse="É coletado diretamente",
)
ALL_NULL = {k: None for k in DEFAULT}

CHANGES = {
    1: {},
    2: {"dwelling_type": "Particular improvisado"},
    3: {"wall_material": "Outro Material", "floor_material": "Outro material"},
    4: {"n_persons": 3, "address_extra": "CAPELA"},
    5: {"n_persons": 3},
    6: {"n_families": 5, "rent": 100.0},
    7: {"rent": 300.0, "has_bathroom": "Não"},
    8: {"n_rooms": 1, "n_bedrooms": 0},
    9: ALL_NULL,
    10: {"rent": 100.0, "income": 0.0, "sewage": "Fossa rudimentar"},
    11: {"income": 0.0, "area_type": "Rurais", "has_piped_water": "Não", "water_supply": "Cisterna", "refuse": "Tem outro destino"},
    12: {"floor_material": "Terra", "has_piped_water": "Não"},
    13: {"sewage": "Vala a céu aberto", "water_supply": "Poço ou nascente", "lighting": "Vela", "refuse": "Tem outro destino"},
}

# Geocoder points as (family code text, x, y); 99 has no registry row.
GEOCODES = {1: (1, 1), 2: (2, 2), 3: (21, 1), 4: (3.5, 1), 5: (4, 5), 6: (5, 1), 7: (8, 8), 8: (9, 9),
            10: (12, 2), 11: (30, 30), 12: (1, 2), 99: (1, 3)}
FIXES = {12: (7, 7), 13: (15, 15)}


def _rect(x0, y0, x1, y1):
    return [{"x": float(x), "y": float(y)} for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))]


SETTLEMENTS = [
    ("A", 10, 25.0, [[_rect(0, 0, 4, 6)]]),
    ("B", 2, 0.0, [[_rect(3, 0, 6, 4)]]),
    ("C", 100, 7.0, [[_rect(20, 0, 22, 2)]]),
    ("D", 5, 100.0, [[_rect(10, 0, 14, 4), _rect(11, 1, 13, 3)]]),
]


def persons(spark: SparkSession):
    rows = []
    pid = 0
    for fam, change in CHANGES.items():
        attrs = {**DEFAULT, **change}
        for _ in range(2):
            pid += 1
            rows.append(
                dict(person_id=pid, family_id=fam, updated_at=None, source_file="lote_01.xlsx", homeless=1 if fam == 9 else 0, **attrs)
            )
    return spark.createDataFrame(rows, PERSONS)


def points(spark: SparkSession):
    rows = [
        dict(point_id=i, family_code=str(fam), geometry={"x": float(x), "y": float(y)}, match_quality="rooftop", geocoded_at=None)
        for i, (fam, (x, y)) in enumerate(GEOCODES.items(), start=1)
    ]
    return spark.createDataFrame(rows, FAMILY_POINTS)


def fixes(spark: SparkSession):
    rows = [dict(family_id=fam, lon=float(x), lat=float(y), fixed_at=None, fixed_by="tec01") for fam, (x, y) in FIXES.items()]
    return spark.createDataFrame(rows, POINT_FIXES)


def outlines(spark: SparkSession):
    rows = [dict(settlement=n, dwellings=d, removal_pct=p, geometry=g, surveyed_at=None) for n, d, p, g in SETTLEMENTS]
    return spark.createDataFrame(rows, SETTLEMENT_OUTLINES)
