"""Runnable jobs: each takes a session and the folder holding the four tables.

Every job reads ``registry_persons``, ``family_points``, ``point_fixes`` and
``settlement_outlines`` from ``folder`` (``<folder>/<table>.parquet``), runs
one query and returns its result as a DataFrame. Jobs that publish tables or
reports write them under a fresh run folder below ``spark.checkpoint.dir``.

Intermediate tables used more than once (scored units, placed units) are
written once and read back, which cuts the lineage: later steps start from
stored files, also when an executor is lost.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moradia.config import checkpoint_root, run_folder
from moradia.operators.joins import null_safe_anti
from moradia.plans import geocode as G
from moradia.plans import household as H
from moradia.plans import hybrid as Y
from moradia.plans import locations as L
from moradia.plans import quality as Q
from moradia.plans import reports as R
from moradia.plans import territorial as TT
from moradia.schema import PERSONS, POINT_FIXES, SRID_LONLAT, SRID_UTM23S
from moradia.sources.regional_csv import (
    read_partitioned_csv,
    read_regional_csv,
    write_partitioned_csv,
    write_regional_csv,
)
from moradia.sources.spatial_parquet import write_spatial_parquet
from moradia.sources.tables import read_fixes, read_outlines, read_persons, read_points, write_table
from moradia.streaming.ingest import ingest_registry as _ingest_registry
from moradia.streaming.ingest import read_stream_table, start_fix_stream, start_registry_stream, table_source


class Study:
    """The study's intermediate results over one folder of input tables.

    Each property is computed on first use; the shared ones are written to
    the run folder and read back.
    """

    def __init__(self, spark: SparkSession, folder: str, job: str = "study"):
        self.spark = spark
        self.folder = folder
        self.out = run_folder(spark, job)
        self._memo: dict = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    @property
    def persons(self) -> DataFrame:
        return self._get("persons", lambda: read_persons(self.spark, self.folder))

    @property
    def points(self) -> DataFrame:
        return self._get("points", lambda: read_points(self.spark, self.folder))

    @property
    def fixes(self) -> DataFrame:
        return self._get("fixes", lambda: read_fixes(self.spark, self.folder))

    @property
    def outlines(self) -> DataFrame:
        return self._get("outlines", lambda: read_outlines(self.spark, self.folder))

    @property
    def families(self) -> DataFrame:
        return self._get("families", lambda: H.family_rows(self.persons))

    @property
    def family_table(self) -> DataFrame:
        """Family rows written once: numbering reads them several times."""
        return self._get("family_table", lambda: write_table(self.families, self.path("family_rows")))

    @property
    def units(self) -> DataFrame:
        return self._get(
            "units",
            lambda: H.need_units(
                self.family_table,
                H.homeless_units(self.persons),
                H.cohabitation_units(H.with_row_hash(self.family_table), "family_row"),
            ),
        )

    @property
    def scored(self) -> DataFrame:
        return self._get("scored", lambda: write_table(H.score_units(self.units), self.path("scored_units")))

    @property
    def scored_units(self) -> DataFrame:
        """Scored units keyed by content hash, without the sort that dense numbers cost."""
        return self._get("scored_units", lambda: H.score_units(H.hashed_units(self.families, H.homeless_units(self.persons))))

    @property
    def placement_units(self) -> DataFrame:
        """The same units written once for the placement joins."""
        return self._get("placement_units", lambda: write_table(self.scored_units, self.path("placement_units")))

    @property
    def corrected(self) -> DataFrame:
        return self._get(
            "corrected", lambda: write_table(G.apply_point_fixes(self.points, self.fixes), self.path("corrected_points"))
        )

    @property
    def placements(self) -> DataFrame:
        """Point-level placement, written once: the unit join reads it several times."""
        return self._get(
            "placements",
            lambda: write_table(
                Y.placements_from_pairs(self.corrected, self.pairs), self.path("placements")
            ),
        )

    @property
    def pairs(self) -> DataFrame:
        """Point-outline containment pairs, written once (the spatial test is the costly step)."""
        return self._get(
            "pairs", lambda: write_table(Y.settlement_pairs(self.corrected, self.outlines), self.path("pairs"))
        )

    @property
    def unit_counts(self) -> DataFrame:
        """Equal units of each family counted, written once."""
        build = lambda: Y.unit_counts(self._memo.get("placement_units", self.scored_units))
        return self._get("unit_counts", lambda: write_table(build(), self.path("unit_counts")))

    @property
    def need(self) -> DataFrame:
        """Per family code: its units, and those in deficit and in inadequacy."""
        return self._get("need", lambda: write_table(H.family_need(self.unit_counts), self.path("family_need")))

    @property
    def placed_counts(self) -> DataFrame:
        """Placed rows as counts of equal ones, written once: what the reports read."""

        def build() -> DataFrame:
            units, placements = _side_by_side(lambda: self.unit_counts, lambda: self.placements)
            return write_table(Y.placed_counts(units, placements), self.path("placed_counts"))

        return self._get("placed_counts", build)

    @property
    def placed(self) -> DataFrame:
        """Every placed row, written once, for the jobs that return or publish them."""

        def build() -> DataFrame:
            units, placements = _side_by_side(lambda: self.placement_units, lambda: self.placements)
            return write_table(Y.units_with_placements(units, placements), self.path("placed_units"))

        return self._get("placed", lambda: Y.place_units(build()))

    @property
    def estimates(self) -> DataFrame:
        return self._get("estimates", lambda: Y.settlement_estimates(self.placed_counts, self.outlines))

    @property
    def report(self) -> DataFrame:
        return self._get("report", lambda: Y.settlement_report(self.placed_counts, self.estimates))


def _side_by_side(first, second) -> tuple[DataFrame, DataFrame]:
    """Two tables built at the same time.

    The registry side (family rows to scored units) and the geocoding side
    (corrected points, containment pairs, placements) share no table, so they are
    submitted from two threads and Spark runs their jobs concurrently, filling
    slots that one side leaves idle.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        other = pool.submit(first)
        table = second()
        return other.result(), table


def _write_reports(reports: dict, study: Study) -> None:
    """Write small independent reports as concurrent Spark jobs.

    Each report is a few rows computed from stored tables; submitting them
    together lets the scheduler run their stages side by side.
    """
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        futures = [
            pool.submit(write_regional_csv, df, study.path(name), True) for name, df in reports.items()
        ]
        for f in futures:
            f.result()


def _stable_table(spark: SparkSession, folder: str, name: str) -> str:
    """A fixed location per source folder, so a rerun replaces the same table."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/moradia/tables/{tag}/{name}"


# Ingest -------------------------------------------------------------------


def ingest_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Land the registry extract as the typed persons table (replaced on rerun)."""
    source = f"{folder.rstrip('/')}/registry_persons.parquet"
    return _ingest_registry(spark, source, _stable_table(spark, folder, "registry_persons"))


def registry_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the registry extracts into the persons table, then read it.

    The stream consumes everything that has landed (available-now trigger).
    Its table and checkpoint sit at a fixed place per source folder, so a
    rerun after a stop resumes where it was and reads only files that landed
    since.
    """
    out = _stable_table(spark, folder, "registry_stream")
    source, file_glob = table_source(spark, folder, "registry_persons")
    query = start_registry_stream(spark, source, f"{out}/persons", f"{out}/checkpoint", file_glob=file_glob)
    query.awaitTermination()
    return read_stream_table(spark, f"{out}/persons", PERSONS)


# Household approach -------------------------------------------------------


def family_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct family rows (family code and 17 attributes); members who disagree give several rows."""
    return Study(spark, folder).families


def homeless_units(spark: SparkSession, folder: str) -> DataFrame:
    """One homelessness unit (ID7) per family code with a member living on the street."""
    return H.homeless_units(read_persons(spark, folder))


def cohabitation_units(spark: SparkSession, folder: str) -> DataFrame:
    """One unit per additional family sharing a dwelling (ID1..ID3), per family row."""
    return H.cohabitation_units(Study(spark, folder).families)


def need_units(spark: SparkSession, folder: str) -> DataFrame:
    """All housing-need units, numbered 1..N: family rows, then ID7, ID1, ID2, ID3."""
    return Study(spark, folder).units


def score_units(spark: SparkSession, folder: str) -> DataFrame:
    """Every unit with its 16 indicator states, both roll-ups and its need class."""
    return H.score_units(Study(spark, folder).units)


def need_class(spark: SparkSession, folder: str) -> DataFrame:
    """Deficit and inadequacy roll-ups and the need class of every unit."""
    return H.need_class(score_units(spark, folder))


def policy_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """The first housing policy answering each unit's problems, whatever its location."""
    return H.policy_cascade(score_units(spark, folder))


def shared_lot_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each family row's address complement marks a flat, shared lot or annex."""
    return H.shared_lot_flag(Study(spark, folder).families)


# What each indicator flags, for the jobs' descriptions.
INDICATOR_MEANING = {
    "D01": "an improvised dwelling",
    "D02": "walls of unsuitable material",
    "D03": "a crowded flat or shared lot",
    "D04": "an additional family sharing the dwelling",
    "D05": "rent paid for a dwelling with a basic inadequacy",
    "D06": "a single-room dwelling",
    "D07": "a family living on the street",
    "I01": "three or more persons per bedroom",
    "I02": "no bathroom",
    "I03": "an earth or scrap-wood floor",
    "I04": "no piped water inside an urban dwelling",
    "I05": "sewage to a pit, ditch, water body or elsewhere",
    "I06": "an urban dwelling off the public water network",
    "I07": "no metered electric lighting",
    "I08": "uncollected refuse in an urban area",
    "I09": "rent of 30 percent or more of income",
}


def _family_indicator(code: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return H.family_indicator(Study(spark, folder).families, code)

    job.__name__ = f"{code.lower()}_indicator"
    job.__doc__ = f"Indicator {code}, {INDICATOR_MEANING[code]}: its state for every family row, with the inputs it reads."
    return job


def _unit_indicator(code: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return H.unit_indicator(Study(spark, folder).units, code)

    job.__name__ = f"{code.lower()}_indicator"
    job.__doc__ = f"Indicator {code}, {INDICATOR_MEANING[code]}: its state for every need unit."
    return job


d01_improvised_dwelling = _family_indicator("D01")
d02_unsuitable_walls = _family_indicator("D02")
d03_crowded_shared_lot = _family_indicator("D03")
d04_cohabitation = _unit_indicator("D04")
d05_rent_with_inadequacy = _family_indicator("D05")
d06_single_room = _family_indicator("D06")
d07_homelessness = _unit_indicator("D07")
i01_overcrowding = _family_indicator("I01")
i02_no_bathroom = _family_indicator("I02")
i03_unsuitable_floor = _family_indicator("I03")
i04_no_piped_water = _family_indicator("I04")
i05_sewage = _family_indicator("I05")
i06_no_mains_water = _family_indicator("I06")
i07_electricity = _family_indicator("I07")
i08_refuse_collection = _family_indicator("I08")
i09_rent_burden = _family_indicator("I09")


def household_needs_report(spark: SparkSession, folder: str) -> DataFrame:
    """Registry to the 18-row component table; writes scored units and the CSV report."""
    study = Study(spark, folder, "household")
    # A single task's 18 rows: stored and read back, they keep their order.
    report = write_table(H.household_report(study.scored), study.path("household_report"))
    write_regional_csv(report, study.path("household_report_csv"), single_file=True)
    return report


def consolidated_families(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per family, merged from conflicting member rows, with its need class.

    Writes the consolidated table, and the persons without a family code in a
    table of their own, for staff to complete.
    """
    study = Study(spark, folder, "consolidated")
    write_table(study.persons.where("family_id is null"), study.path("persons_without_family"))
    return write_table(H.consolidated_families(study.persons), study.path("consolidated_families"))


# Geocoding -----------------------------------------------------------------


def family_code_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """The geocoder's text family codes read as bigint family codes (null when unreadable)."""
    return G.normalize_family_codes(read_points(spark, folder))


def geocode_key_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Geocoded points whose family code cannot be read, so they never match the registry."""
    return G.geocode_key_rejects(read_points(spark, folder))


def apply_point_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected points: manual fixes replace every geocoded point of their family."""
    return G.apply_point_fixes(read_points(spark, folder), read_fixes(spark, folder))


def point_fix_stream_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the manual fixes into an append-only log; apply the log on read."""
    out = _stable_table(spark, folder, "fix_stream")
    source, file_glob = table_source(spark, folder, "point_fixes")
    query = start_fix_stream(spark, source, f"{out}/fix_log", f"{out}/checkpoint", file_glob=file_glob)
    query.awaitTermination()
    return G.apply_point_fixes(read_points(spark, folder), read_stream_table(spark, f"{out}/fix_log", POINT_FIXES))


def multi_point_families(spark: SparkSession, folder: str) -> DataFrame:
    """Families with two or more corrected points (placement is decided per family)."""
    return G.multi_point_families(apply_point_fixes(spark, folder))


def families_without_point(spark: SparkSession, folder: str) -> DataFrame:
    """Registry families left without any corrected point; they count as outside."""
    study = Study(spark, folder)
    return G.families_without_point(study.families, study.corrected)


def points_without_family(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected points whose family code has no registry row; they count in no report."""
    study = Study(spark, folder)
    return G.points_without_family(study.corrected, study.persons)


def locate_families(spark: SparkSession, folder: str) -> DataFrame:
    """Scored units with their corrected points; writes the located units table."""
    study = Study(spark, folder, "locate")
    located = G.locate_units(*_side_by_side(lambda: study.placement_units, lambda: study.corrected))
    geo = located.withColumn("geometry", F.when(F.col("x").isNotNull() | F.col("y").isNotNull(), F.struct("x", "y")))
    write_spatial_parquet(geo, study.path("located_units"), "geometry", SRID_LONLAT)
    return study.spark.read.parquet(study.path("located_units")).select(*located.columns)


def point_correction_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Registry families whose location is missing or unusable, most needy first."""
    study = Study(spark, folder, "worklist")
    return L.point_correction_worklist(study.points, study.fixes, study.need, L.study_area(study.outlines))


# Territorial approach ---------------------------------------------------


def territorial_by_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Per outline row, the dwellings planned for removal and those that remain."""
    return TT.territorial_by_settlement(read_outlines(spark, folder))


def territorial_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Municipal territorial totals; writes the one-row regional CSV."""
    result = TT.territorial_estimate(read_outlines(spark, folder))
    write_regional_csv(result, f"{run_folder(spark, 'territorial')}/territorial_csv", single_file=True)
    return result


def reproject_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Every outline vertex with its part, ring and vertex index in longitude/latitude."""
    return TT.outline_vertices(read_outlines(spark, folder))


def settlement_name_check(spark: SparkSession, folder: str) -> DataFrame:
    """Naming problems of settlement outlines: repeated, null, blank edges, case clashes."""
    return TT.settlement_name_check(read_outlines(spark, folder))


def regional_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-settlement territorial table as regional CSV and read it back."""
    table = TT.territorial_by_settlement(read_outlines(spark, folder))
    path = f"{run_folder(spark, 'regional_csv')}/territorial_by_settlement"
    write_regional_csv(table, path)
    return read_regional_csv(spark, path, table.schema)


# Hybrid approach --------------------------------------------------------


def point_in_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Each corrected point with every settlement outline containing it (boundary inside)."""
    return Y.point_in_settlement(apply_point_fixes(spark, folder), read_outlines(spark, folder))


def place_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units tagged inside each containing outline, or outside with a housing policy."""
    return Study(spark, folder, "place").placed


def settlement_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Per outline row: registry counts inside, removals, and the reconciled estimates."""
    return Study(spark, folder, "estimates").estimates


def registry_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per outline row, the share of surveyed dwellings the registry reaches."""
    return Y.registry_coverage(Study(spark, folder, "coverage").estimates)


def hybrid_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: hybrid deficit and inadequacy inside, outside and in total.

    Writes the placed units table and the territorial, hybrid, inside and
    outside reports as regional CSV.
    """
    study = Study(spark, folder, "hybrid")
    _side_by_side(lambda: study.placement_units, lambda: study.placements)
    # The placed rows are published, not read: they are written while the reports are computed.
    with ThreadPoolExecutor(max_workers=1) as pool:
        placed = pool.submit(lambda: study.placed)
        hybrid = _hybrid_reports(study)
        placed.result()
    return hybrid


def _hybrid_reports(study: Study) -> DataFrame:
    estimates = write_table(study.estimates, study.path("settlement_estimates"))
    hybrid = write_table(Y.hybrid_summary(study.placed_counts, estimates), study.path("hybrid_summary"))
    _write_reports(
        {
            "territorial_csv": TT.territorial_estimate(study.outlines),
            "hybrid_csv": hybrid,
            "inside_csv": Y.inside_summary(study.placed_counts, estimates),
            "outside_csv": Y.outside_summary(study.placed_counts),
        },
        study,
    )
    return hybrid


def inside_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Component table inside settlements, with removal and dwelling rows per outline."""
    study = Study(spark, folder, "inside")
    return Y.inside_summary(study.placed_counts, study.estimates)


def outside_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Component table outside all settlements: failing counts and shares."""
    return Y.outside_summary(Study(spark, folder, "outside").placed_counts)


def settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 report values of each settlement, one block per outline row."""
    return Study(spark, folder, "report").report


def settlement_report_true_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The settlement report without zeroing D counts of settlements lacking inadequacy.

    The study's report shows D01..D07 as 0 in a settlement with no unit classed
    as inadequacy even when it has deficit units; this variant keeps the true
    counts, for comparison.
    """
    study = Study(spark, folder, "report_true")
    return Y.settlement_report(study.placed_counts, study.estimates, zero_without_inadequacy=False)


def settlement_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the settlement report with one folder per settlement name."""
    study = Study(spark, folder, "reports")
    report = write_table(study.report, study.path("settlement_report"))
    write_partitioned_csv(report, study.path("by_settlement"), "settlement")
    return report


def settlement_report_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write per-settlement folders, then read the whole tree back in one scan."""
    study = Study(spark, folder, "roundtrip")
    report = study.report
    path = study.path("by_settlement")
    write_partitioned_csv(report, path, "settlement")
    return read_partitioned_csv(spark, path, report.schema, "settlement").select(*report.columns)


def settlement_layer(spark: SparkSession, folder: str) -> DataFrame:
    """One map row per outline with the report values of its name; written as spatial Parquet."""
    study = Study(spark, folder, "layer")
    layer = Y.settlement_layer(study.report, study.outlines)
    path = study.path("settlement_layer")
    write_spatial_parquet(layer, path, "geometry", SRID_UTM23S)
    return spark.read.parquet(path)


def settlement_layer_by_outline(spark: SparkSession, folder: str) -> DataFrame:
    """Map layer where each outline row keeps its own report values (no summing by name)."""
    study = Study(spark, folder, "layer_by_outline")
    layer = Y.settlement_layer_by_outline(study.placed_counts, study.outlines)
    path = study.path("settlement_layer_by_outline")
    write_spatial_parquet(layer, path, "geometry", SRID_UTM23S)
    return spark.read.parquet(path)


def problem_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Units per combination of failed indicators; writes the ranked CSV."""
    study = Study(spark, folder, "combinations")
    combos = Y.ranked(write_table(Y.problem_counts(study.placed_counts), study.path("combinations")))
    # Signatures are bounded (two locations times 2^16 code sets), so one
    # ordered output file is safe.
    write_regional_csv(combos, study.path("combinations_csv"), single_file=True)
    return combos


def settlement_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Inside units per settlement name by need class."""
    study = Study(spark, folder, "class_counts")
    return Y.settlement_class_counts(study.placed_counts, study.outlines)


def outside_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Outside units by need class, including points without a registry row."""
    return Y.outside_class_counts(Study(spark, folder, "outside_counts").placed_counts)


def need_class_by_unit_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Placed rows by location, unit kind and need class."""
    return Y.need_class_by_unit_kind(Study(spark, folder, "unit_kinds").placed_counts)


def policy_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Outside units by housing policy, including those with no policy."""
    return Y.policy_counts(Study(spark, folder, "policies").placed_counts)


def settlement_has_inadequacy(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each settlement holds a unit classed as inadequacy (gates its D counts)."""
    study = Study(spark, folder, "has_inadequacy")
    return Y.settlement_has_inadequacy(study.placed_counts, study.outlines)


def families_outside_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Families (with or without a point) that have no unit inside any settlement."""
    study = Study(spark, folder, "outside_families")
    return Y.families_outside_settlements(study.families, study.corrected, study.pairs)


def placement_by_match_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per point source and geocoder match level: points, points inside settlements, share inside."""
    return Y.placement_by_match_quality(read_points(spark, folder), read_fixes(spark, folder), read_outlines(spark, folder))


def overlap_units(spark: SparkSession, folder: str) -> DataFrame:
    """Located rows counted in two or more outlines because the outlines overlap."""
    study = Study(spark, folder, "overlap")
    return Y.overlap_units(study.scored_units, study.pairs)


def settlement_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of settlement outlines that share some area, with the units counted in both."""
    study = Study(spark, folder, "overlap_pairs")
    need, pairs = _side_by_side(lambda: study.need, lambda: study.pairs)
    return L.settlement_overlap_pairs(study.outlines, pairs, need)


def families_near_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Families counted as outside with a point within 50 metres of a settlement."""
    study = Study(spark, folder, "near_settlements")
    need, corrected = _side_by_side(lambda: study.need, lambda: study.corrected)
    return L.families_near_settlements(corrected, study.outlines, need)


def outside_need_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Map cells where families in need concentrate outside all surveyed settlements."""
    study = Study(spark, folder, "hotspots")
    need, placements = _side_by_side(lambda: study.need, lambda: study.placements)
    return L.outside_need_hotspots(placements, need, L.study_area(study.outlines))


def estimate_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Step by step, why the hybrid totals differ from the household totals."""
    study = Study(spark, folder, "bridge")
    hybrid = Y.hybrid_summary(study.placed_counts, study.estimates)
    return L.estimate_bridge(study.need, study.corrected, study.pairs, hybrid)


def unlocated_families_correction(spark: SparkSession, folder: str) -> DataFrame:
    """The hybrid estimate with located families standing for those whose location is missing or too coarse."""
    study = Study(spark, folder, "correction")
    unlocated = L.point_correction_worklist(study.points, study.fixes, study.need, L.study_area(study.outlines))
    located = null_safe_anti(study.unit_counts, unlocated, "family_id")
    located_counts = write_table(
        Y.placed_counts(located, study.placements).where("need_class is not null"), study.path("located_counts")
    )
    placed = study.placed_counts.where("need_class is not null")
    return Y.corrected_estimate(placed, located_counts, study.outlines, Y.hybrid_summary(study.placed_counts, study.estimates))


def open_need_data(spark: SparkSession, folder: str) -> DataFrame:
    """Placed housing need as open data: every row stands for at least five families.

    Writes the published rows, and nothing else, as regional CSV.
    """
    study = Study(spark, folder, "open_data")
    units, placements = _side_by_side(lambda: study.unit_counts, lambda: study.placements)
    published = write_table(Y.published_need(units, placements), study.path("published_need"))
    write_regional_csv(published, study.path("open_data_csv"))
    return published


def publish_component_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the household, inside, outside and settlement reports, each in printed order.

    Writes one regional CSV for each of the first three and one report for each
    settlement name, and returns all lines in one table.
    """
    study = Study(spark, folder, "publish")
    _side_by_side(lambda: study.placement_units, lambda: study.placements)
    reports = {
        "domiciliar": H.household_report(study.placement_units),
        "dentro": Y.inside_summary(study.placed_counts, study.estimates),
        "fora": Y.outside_summary(study.placed_counts),
        "nucleos": study.report,
    }
    reports = {name: write_table(report, study.path(f"report_{name}")) for name, report in reports.items()}
    lines = {name: R.with_position(report) for name, report in reports.items()}
    write_partitioned_csv(lines.pop("nucleos"), study.path("nucleos_csv"), "settlement", order="position")
    # One task sorts and writes each of these small reports, so its lines stay in order.
    printed = {f"{name}_csv": x.repartition(1).sortWithinPartitions("position").drop("position") for name, x in lines.items()}
    _write_reports(printed, study)
    return R.stacked_reports(reports)


# Quality --------------------------------------------------------------------


def registry_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls and unknown category values per registry column."""
    return Q.registry_quality_profile(read_persons(spark, folder))


def family_member_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Families whose members disagree on attributes, with their number of variants."""
    return Q.family_member_conflicts(Study(spark, folder).families)


def duplicate_person_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows delivered more than once, with their number of copies."""
    return Q.duplicate_person_rows(read_persons(spark, folder))



def registry_update_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per source workbook, person rows updated after the extract's cut-off."""
    return Q.registry_update_lag(read_persons(spark, folder))


def repair_registry_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The persons table with misspelt answers in the study's wording, written as a new table."""
    return write_table(Q.repaired_answers(read_persons(spark, folder)), f"{run_folder(spark, 'repaired')}/registry_persons")
