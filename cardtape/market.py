"""Market constants shared across jobs."""

from datetime import date, datetime

# A card's six playing stats, in the order used by keys and files.
STATS = ("pace", "shooting", "passing", "dribbling", "defending", "physicality")

# Inclusive (min, max) rating ranges for regular fodder and tracked special cards.
FODDER_RATINGS = (83, 91)
SPECIAL_RATINGS = (79, 88)

# Normalized card versions (trimmed and lowercased).
NORMAL_VERSION = "normal"
SPECIAL_VERSION = "form star"

SQUAD_SIZE = 11

# Segment name that distinguishes a challenge's summary row from its squad rows.
SUMMARY_SEGMENT = "SBC Information"

# Placeholder in challenge lists for a price or link missing from the source page.
NOT_AVAILABLE = "N/A"

# Base date on which every index averages 100.
BASE_DAY = date(2024, 9, 27)

# Default as-of timestamp for jobs. Jobs never read the wall clock.
DEFAULT_AS_OF = datetime(2024, 11, 4, 18)
