"""Format item rankings as text reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.times import format_utc_timestamp

# Downstream consumers parse this published report format. The heading is Chinese for "time",
# and "item" is followed by a full-width colon.
HEADER_SEPARATOR = "=" * 28 + "\n"
TIME_LINE = "时间%s\n"
ITEM_LINE = "NO: %s:item：%sview: %s\n"
FOOTER_SEPARATOR = "=" * 43 + "\n"


def format_leaderboard(window_end: Column | str, entries: Column) -> Column:
    """Format one window's report from an array of ``(item_rank, item_id, views)`` structs."""
    lines = F.transform(
        F.sort_array(entries),
        lambda entry: F.format_string(
            ITEM_LINE, entry.item_rank, entry.item_id, entry.views
        ),
    )
    return F.concat(
        F.lit(HEADER_SEPARATOR),
        F.format_string(TIME_LINE, format_utc_timestamp(window_end)),
        F.array_join(lines, ""),
        F.lit(FOOTER_SEPARATOR),
    )
