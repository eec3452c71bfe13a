"""Default settings. Every function that uses one also accepts it as an argument."""

# Time zone for calendar dates and local times, regardless of the session time zone.
TIME_ZONE = "Asia/Seoul"

# An entry is collected if it was published at most this many days before the run.
LOOKBACK_DAYS = 2

# A report covers the report date plus this many preceding days.
REPORT_DAYS = 7

# Number of top articles per report to generate insights for.
INSIGHT_LIMIT = 6

# Minimum and maximum length of an insight, in words or model tokens.
INSIGHT_MIN_LENGTH = 20
INSIGHT_MAX_LENGTH = 60

# Minimum length, in code points, for a summary or corpus to be analysed.
MIN_SUMMARY_CHARS = 30
MIN_CORPUS_CHARS = 100

# Maximum article text per model call, in code points. Hosted models accept longer
# inputs, so most reports fit in a single hosted model call.
CHUNK_CHARS = 20_000
HOSTED_MODEL_CHARS = 400_000
