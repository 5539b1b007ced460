"""The text report: the six analytic results under section titles, as numbered lines.

Only the aggregated report rows are formatted; each section is capped at its
display limit, so the report is small whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolake.plans import reports


def _s(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit("n/a"))


def _fixed(col: str, places: int) -> Column:
    return F.coalesce(F.format_number(F.col(col).cast("double"), places), F.lit("n/a"))


SECTIONS = [
    (
        "Monthly means of living room and office",
        lambda t: reports.monthly_summary(t),
        ["month"],
        lambda: F.format_string(
            "month %s: living room %s C, %s %%; office %s C, %s %%; living-room CO2 %s ppm",
            _s("month"), _fixed("temp_salon", 2), _fixed("hum_salon", 2), _fixed("temp_bureau", 2),
            _fixed("hum_bureau", 2), _fixed("air_salon", 0),
        ),
        12,
    ),
    (
        "Correlation of living-room CO2 with humidity",
        lambda t: reports.monthly_correlation(t),
        ["month"],
        lambda: F.format_string("month %s: r = %s", _s("month"), _fixed("correlation", 3)),
        12,
    ),
    (
        "Night-time living room minus outdoor temperature (02:00 to 06:59)",
        lambda t: reports.night_insulation(t),
        ["month"],
        lambda: F.format_string("month %s: %s C", _s("month"), _fixed("mean_delta", 2)),
        12,
    ),
    (
        "Hours with the office at or above 27 C",
        lambda t: reports.hours_above_threshold(t),
        ["month"],
        lambda: F.format_string("month %s: %s h", _s("month"), _fixed("hours", 2)),
        12,
    ),
    (
        "Office minus living-room humidity by temperature-difference band",
        lambda t: reports.rank_band_contrast(t),
        [],
        lambda: F.format_string(
            "coolest office 20%%: %s %%; hottest office 10%%: %s %%", _fixed("low_band_mean", 2), _fixed("high_band_mean", 2)
        ),
        1,
    ),
    (
        "Days with the highest living-room CO2 peak",
        lambda t: reports.peak_days(t),
        ["rank"],
        lambda: F.format_string(
            "%s. %s: peak %s ppm, mean living room %s C", _s("rank"), _s("day"), _fixed("peak", 0), _fixed("mean_temp", 2)
        ),
        5,
    ),
]


def report_lines(readings: DataFrame) -> DataFrame:
    """(section, line_no, line): each section's title, then its result rows in order."""
    spark = readings.sparkSession
    parts = []
    for i, (title, query, order, fmt, limit) in enumerate(SECTIONS, start=1):
        rows = query(readings)
        ordered = rows.orderBy(*order) if order else rows
        shown = ordered.limit(limit).select(fmt().alias("line"), *(order or [F.lit(0).alias("__o")]))
        w = Window.orderBy(*(order or ["__o"]))
        body = shown.select(F.lit(i).alias("section"), (F.row_number().over(w) + 1).alias("line_no"), "line")
        head = spark.createDataFrame([(i, 1, f"{i}. {title}")], "section int, line_no int, line string")
        parts += [head, body.select(F.col("section").cast("int"), F.col("line_no").cast("int"), "line")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_report(lines: DataFrame, path: str) -> None:
    """Write the report as one UTF-8 text file.

    The report is a few dozen lines, so it is gathered into one partition and
    sorted there, which avoids the sampling pass of a global sort.
    """
    (
        lines.coalesce(1).sortWithinPartitions("section", "line_no").select("line")
        .write.mode("overwrite").text(path)
    )
