"""IP geolocation and nearest-airport assignment as Spark DataFrame jobs.

Three raw text feeds (network blocks, airports, user requests) are validated,
turned into dimensions, joined by longest-prefix match and searched for the
nearest airport within a radius.  Every operator takes and returns DataFrames
and is built from Spark's own expressions, joins, aggregates and windows.
"""

EARTH_RADIUS_KM = 6371.0088
DEFAULT_RADIUS_KM = 5000.0
