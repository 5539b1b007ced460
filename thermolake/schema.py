"""Names and types shared by every stage of the readings data."""

from __future__ import annotations

from pyspark.sql import types as T

# The four sensor spots of a home: living room, bedroom, office, outdoors.
ROOMS = ["salon", "chambre", "bureau", "exterieur"]
INDOOR_ROOMS = ["salon", "chambre", "bureau"]
# The three quantities each spot reports.
QUANTITIES = ["temperature", "humidity", "air"]

# The 12 measures in their fixed order (room by room).
MEASURES = [f"{q}_{room}" for room in ROOMS for q in QUANTITIES]

HOME = "home"
TS = "timestamp"
KEY = [HOME, TS]

# Exact type of a stored measure: 13 integer digits and 15 decimals.
DEC = T.DecimalType(28, 15)
DEC_TEXT = "decimal(28,15)"

READING_SCHEMA = T.StructType(
    [T.StructField(HOME, T.StringType()), T.StructField(TS, T.TimestampNTZType())]
    + [T.StructField(m, DEC) for m in MEASURES]
)

READING_DDL = ", ".join(
    [f"{HOME} STRING", f"`{TS}` TIMESTAMP_NTZ"] + [f"{m} DECIMAL(28,15)" for m in MEASURES]
)

# Field names a well-formed message carries; anything else is an extra field.
MESSAGE_FIELDS = [TS, HOME] + MEASURES

# Validation outcomes, in the order the rules are applied.
REASONS = [
    "blank",
    "malformed_json",
    "missing_key",
    "bad_key",
    "missing_measure",
    "non_numeric",
]
OUTCOMES = REASONS + ["valid"]
