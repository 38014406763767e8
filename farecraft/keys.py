"""Key columns for each table grain."""

ZONE = "pulocationid"

# A cell is a zone in one clock hour of one date: one row of the demand panel.
CELL = ["pickup_hour", ZONE]

# A level is a (zone, hour of day) pair. It contains at most one cell per date.
LEVEL = [ZONE, "hour"]

# A segment is a zone tier in or out of rush hours. Prices are chosen per segment.
SEGMENT = ["zone_seg", "rush_seg"]

STUDY_SEGMENT = ["study_id", *SEGMENT]
