"""Default thresholds, periods and report sizes."""

MINUTE = 60
HOUR = 3600
DAY = 86400
WEEK = 7 * DAY

# Peg price and the maximum absolute deviations (inclusive) for the healthy and warning statuses.
PEG = 1.0
HEALTHY_BAND = 0.001
WARNING_BAND = 0.005
PEG_STATUSES = ("healthy", "warning", "critical")

# Z-score trailing window, minimum observation count and status thresholds.
ZSCORE_WINDOW_SECONDS = DAY
MIN_OBSERVATIONS = 2
UNUSUAL_ZSCORE = 1
OUTLIER_ZSCORE = 2
ZSCORE_STATUSES = ("normal", "unusual", "outlier")

# Maximum lead time between an alarm and the depeg it predicts.
ALARM_HORIZON = 6 * HOUR

# Maximum symbol length in the raw table, polling interval, and maximum delay before a load is
# considered late.
MAX_TOKEN_LENGTH = 10
POLL_SECONDS = 60
MAX_LOAD_DELAY = 600

# Maximum gap between a token's observations, and maximum age before a price expires.
MAX_UPDATE_GAP = 2 * HOUR
MAX_PRICE_AGE = DAY

# Tokens that reports feature, benchmark against and exclude, and the filter value that selects all tokens.
FEATURED_TOKENS = ("USDC", "USDT")
BENCHMARK_TOKEN = "USDC"
HIDDEN_TOKENS = ("DAI",)
ALL_TOKENS = "All"

# Report page sizes.
HEALTH_QUERY_LIMIT = 1000
ZSCORE_QUERY_LIMIT = 5000
PRICE_TABLE_ROWS = 50
ZSCORE_TABLE_ROWS = 100
TOKEN_CARDS = 4
HISTOGRAM_BINS = 30

# Chart colours for the z-score statuses.
STATUS_COLOURS = {"normal": "#28a745", "unusual": "#ffc107", "outlier": "#dc3545"}

# Start of the held-out test period for predictive models, in epoch seconds: 2024-03-05 UTC.
TEST_SPLIT_TIMESTAMP = 1_709_596_800

# Maximum rows per group for a single task, and the Spark config key that overrides it.
# Larger groups are split across tasks.
GROUP_LIMIT = 250_000
GROUP_LIMIT_SETTING = "spark.parwatch.groupLimit"

# Target rows per task when scoring a large history, and the Spark config key that overrides it.
TASK_ROWS = 500_000
TASK_ROWS_SETTING = "spark.parwatch.taskRows"

# Spark config key for the maximum input bytes per micro-batch. If unset, a batch reads all available data.
BATCH_BYTES_SETTING = "spark.parwatch.batchBytes"
