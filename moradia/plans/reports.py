"""The study's component reports stacked in the order in which they are printed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moradia.plans.hybrid import REPORT_CODE_NAMES, REPORT_CODES

REPORTS = ("domiciliar", "dentro", "fora", "nucleos")


def with_position(report: DataFrame) -> DataFrame:
    """Add ``position``, the printed place of each line: a section's components, then its total."""
    places = F.create_map(*[F.lit(x) for place, code in enumerate(REPORT_CODES, start=1) for x in (REPORT_CODE_NAMES[code], place)])
    return report.withColumn("position", F.try_element_at(places, F.col("code")))


def stacked_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """All lines of the reports in one table, in printed order.

    ``reports`` maps the names in ``REPORTS`` to component reports; columns that
    a report lacks are null in its lines. Lines are ordered by report, in the
    last one by settlement, and by position.
    """
    stacked = None
    for place, name in enumerate(REPORTS):
        lines = with_position(reports[name]).withColumns({"report": F.lit(name), "__report": F.lit(place)})
        stacked = stacked.unionByName(lines, allowMissingColumns=True) if stacked else lines
    by_settlement = F.when(F.col("report") == REPORTS[-1], F.col("settlement"))
    return stacked.orderBy("__report", by_settlement, "position").select(
        "report", "position", "settlement", "code", "component", "inadequate", "share", "adequate", "no_data"
    )
