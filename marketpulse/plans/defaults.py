"""Report parameters the named queries use unless told otherwise."""

# Day shown on the dashboard; the day before it is 2024-02-29 (a leap day).
REPORT_DAY = "2024-03-01"
# Date against which buyer ages are computed.
AS_OF = "2024-03-10"
# Hour up to which the activity tiles count.
TILE_HOUR = "12"
# Micro-batch examined by the seen/unseen device queries: its start and length.
BATCH_START = "2024-03-01 00:00:00"
BATCH_LENGTH = "5 seconds"
# Product search shown in the sale table, and the page of it.
SEARCH_KEYWORD = "toaster"
PAGE = 2
PAGE_SIZE = 10
# Searches answered from the search table; the empty one lists every sale.
SEARCH_KEYWORDS = ("toaster", "TOASTER grey", "lamp white", "go", "", "no such product")
# Join window of orders and their lines, and the lateness watermark of launches.
JOIN_WITHIN = "20 seconds"
LATE_DELAY = "10 minutes"
