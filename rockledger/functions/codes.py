"""Fixed code lists and patterns of the regulator's data formats.

These values define what the reports and the rules accept, so they are stated
here once, in the order the rule catalog documents them.
"""

# Unique well identifier, 21 characters, e.g. 102.13-33-009-29W1.00.
UWI_PATTERN = r"1[0A-DS-W][0-9]\.[0-9]{2}-[0-9]{2}-[0-9]{3}-[0-9]{2}W1\.[0-9]{2}"
# The report extractor's looser UWI pattern: any three digits first, so
# lettered identifiers such as 1W4.… are not found.
EXTRACT_UWI_PATTERN = r"[0-9]{3}\.[0-9]{2}-[0-9]{2}-[0-9]{3}-[0-9]{2}W1\.[0-9]{2}"

# Word characters in the Unicode sense (letters, numbers, underscore), used to
# build whole-word boundaries that do not depend on the JVM's \b flavour.
WORD_CHAR = r"[\p{L}\p{N}_]"
# A five-digit licence number standing as a whole word.
LICENCE_NUMBER = r"(?<![\p{L}\p{N}_])[0-9]{5}(?![\p{L}\p{N}_])"

# Token patterns; all are tested at the start of a token.
BLOCK_DATE_PREFIX = r"^[0-9]{1,2}-[A-Z]{3}-[0-9]{2}"       # 17-MAR-26
WELL_LSD_PREFIX = r"^[0-9]{1,2}[A-D]?-[0-9]{2}-[0-9]{2}-[0-9]{2}"  # 16A-33-09-29
SPILL_DATE_PREFIX = r"^[0-9]{2}-[A-Z]{3}-[0-9]{2}"          # 13-APR-21
SPILL_LSD_PREFIX = r"^[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}"  # 04-22-11-26

# Whole-value patterns of the rules.
SPILL_NO_FULL = r"^[0-9]{4}-[0-9]{2}(-[A-Z])?$"             # 2021-08 or 2021-08-V
SPILL_LSD_FULL = r"^[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}$"

# Target formations of an approval row, in the spelling the parser returns.
FORMATIONS = [
    "Mississippian", "Devonian", "Silurian", "Triassic",
    "Cretaceous", "Jurassic", "Ordovician", "Cambrian",
    "Precambrian",
]

# Valid well class codes (rule WCL-001).
WELL_CLASSES = ["DEV", "DPW", "SWD", "OBS", "INJ", "HZNTL", "PROV", "VERT"]

# UWI character rules: location exception codes (position 2) and drilling
# sequence codes (position 3).
UWI_LOCATION_CODES = ["0", "A", "B", "C", "D", "S", "W"]
UWI_SEQUENCE_CODES = ["0", "2", "3", "4", "5", "6", "7", "8", "9"]

# Recognized spill sources (rule SPL-010) and causes (rule SPL-011).
SPILL_SOURCES = [
    "FLOWLINE", "WELL", "TANK", "PIPELINE", "BATTERY", "OTHER",
    "RISER", "TRUCK", "TREATER", "SATELLITE", "INJECTOR",
]
SPILL_CAUSES = [
    "CORROSION", "HEAD", "EQUIPMENT_FAILURE", "HUMAN_ERROR", "WEATHER", "OTHER",
    "ROLLOVER", "MECHANICAL", "LEAK", "RUPTURE", "OVERFLOW", "UNKNOWN",
]

# Registry well status codes: (code, description, category).
WELL_STATUSES = [
    ("ABD D", "Abandoned Dry", "ABANDONED"),
    ("ABD P", "Abandoned Producer", "ABANDONED"),
    ("ABD SWD", "Abandoned Salt Water Disposal", "ABANDONED"),
    ("ABD WIW", "Abandoned Water Injection Well", "ABANDONED"),
    ("CAN", "Licence Cancelled", "CANCELLED"),
    ("COOP", "Capable Of Oil Production", "PRODUCTION"),
    ("DR", "Drilling Ahead", "DRILLING"),
    ("GIW", "Gas Injection Well", "INJECTION"),
    ("LOC", "Location", "PRE-DRILL"),
    ("PROD GAS", "Producing Gas", "PRODUCTION"),
    ("ST", "Standing", "SUSPENDED"),
    ("SWD", "Salt Water Disposal", "INJECTION"),
    ("WIW", "Water Injection Well", "INJECTION"),
    ("WSW", "Water Source Well", "INJECTION"),
]

# Quarantine review states.
REVIEW_STATES = ["OPEN", "REVIEWED", "FIXED", "ACCEPTED"]

# Calendar range of the date dimension.
CALENDAR_START = "2000-01-01"
CALENDAR_END = "2030-12-31"
