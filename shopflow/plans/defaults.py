"""Default parameters of the parameterised reports, used when a caller gives none."""

# Report day of the daily dashboards and searches.
REPORT_DAY = "2025-11-10"
# Day at which buyer ages are taken.
AS_OF = "2025-11-16"
# Cutoff of the prior-buyer flag.
PRIOR_BUYER_CUTOFF = "2025-11-10 00:00:00"
# Keyword of the sales search, and the page shown.
SEARCH_KEYWORD = "SKU 1"
PAGE_START = 5
PAGE_SIZE = 20
# Range of the brand ranking, '_' standing for a space.
RANGE_START = "2025-11-01_00:00:00"
RANGE_END = "2025-12-01_00:00:00"
# Measure of the day-over-day chart.
HOURLY_MEASURE = "order_amount"
# Starting offsets per log partition; partitions left out start at the latest position.
TOPIC_START_OFFSETS = {0: 2000, 1: 5001, 2: 0}
# SKU ids looked up in the dimension store (repeats and a null included).
SKU_KEYS = (1, 2, 2, None, 17, 250, 999_999, 4_321, 6_000)
# Event-time lateness bound of the order streams (headers may arrive a day and a half late).
STREAM_LATENESS = "3 days"
# Pages on the way to a payment.
FUNNEL_PAGES = ("good_detail", "cart", "trade", "payment")
# First and last day of the report on active, new and returning devices.
PERIOD_START = "2025-11-09"
PERIOD_END = "2025-11-11"
