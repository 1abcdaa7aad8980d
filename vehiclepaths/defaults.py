"""Default settings shared across jobs."""

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400
MICROS_PER_S = 1_000_000

# Path building: the inactivity timeout that ends a path, the feed refresh interval, the allowed
# lateness for streamed pings, and the number of landed files per micro-batch.
PATH_TIMEOUT_S = 600
REFRESH_INTERVAL_S = 60
LATENESS_S = 5
FILES_PER_BATCH = 10

LOCAL_ZONE = "America/Los_Angeles"

# Sentinels for a missing run (in messages and GeoJSON) and an unfiltered selection (in file names).
NO_RUN = "NONE"
MATCH_ALL = "ALL"

# Map viewers cannot animate a line with fewer points.
MIN_DRAWABLE_POINTS = 3

# Steps above the maximum speed are bad position fixes; those under the distance threshold are stationary.
MAX_SPEED_MPS = 40
STATIONARY_THRESHOLD_M = 30
