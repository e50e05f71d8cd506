"""Queries on the app marketing campaign."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.analyses import marketing
from storepulse.sources.feeds import MARKETING
from storepulse.streaming import shopping
from storepulse.streaming.replay import replay

_COMPLETE_EVENTS_SQL = """
SELECT user_id, behavior, channel, epoch_ms(epoch_ms) AS ts FROM marketing_events
WHERE user_id IS NOT NULL AND channel IS NOT NULL AND epoch_ms IS NOT NULL
"""


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the past day's non-uninstall events per channel and behaviour, every five seconds."""
    return marketing.channel_counts(MARKETING.load(spark, data_dir))


def channel_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the marketing events and emit the past day's counts every five seconds."""
    return replay(spark, data_dir, shopping.channel_counts_job, MARKETING)


CHANNEL_COUNTS_SQL = """
SELECT epoch_ms(end_ms - 86400000) AS window_start, epoch_ms(end_ms) AS window_end,
       channel, behavior, count(*) AS events
FROM (SELECT channel, behavior, (floor(epoch_ms / 5000)::BIGINT + step) * 5000 AS end_ms
      FROM marketing_events, generate_series(1, 17280) AS steps(step)
      WHERE epoch_ms IS NOT NULL AND behavior IS DISTINCT FROM 'uninstall')
GROUP BY end_ms, channel, behavior
"""


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per channel at each funnel stage: view, download, install and uninstall."""
    return marketing.channel_funnel(MARKETING.load(spark, data_dir))


CHANNEL_FUNNEL_SQL = f"""
WITH devices AS (
    SELECT channel, min(ts) FILTER (behavior = 'view') AS view_ts,
           list(ts) FILTER (behavior = 'download') AS downloads,
           list(ts) FILTER (behavior = 'install') AS installs,
           list(ts) FILTER (behavior = 'uninstall') AS uninstalls
    FROM ({_COMPLETE_EVENTS_SQL}) GROUP BY user_id, channel
), stages AS (
    SELECT channel,
           list_min([t FOR t IN downloads IF t >= view_ts]) AS download_ts,
           list_min([t FOR t IN installs IF t >= download_ts]) AS install_ts,
           list_min([t FOR t IN uninstalls IF t >= install_ts]) AS uninstall_ts
    FROM devices WHERE view_ts IS NOT NULL
)
SELECT channel, count(*) AS viewed, count(download_ts) AS downloaded,
       count(install_ts) AS installed, count(uninstall_ts) AS uninstalled,
       installed / viewed AS install_rate
FROM stages GROUP BY channel
"""


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each install to the channel of the device's last view, with a one-day lookback."""
    return marketing.install_attribution(MARKETING.load(spark, data_dir))


INSTALL_ATTRIBUTION_SQL = f"""
WITH complete AS ({_COMPLETE_EVENTS_SQL})
SELECT setup.user_id, setup.ts AS install_ts, setup.channel AS install_channel,
       first(touch.channel ORDER BY touch.ts DESC, touch.channel) AS credited_channel,
       max(touch.ts) AS view_ts
FROM complete AS setup
LEFT JOIN complete AS touch
  ON touch.user_id = setup.user_id AND touch.behavior = 'view'
 AND touch.ts BETWEEN setup.ts - INTERVAL 24 HOUR AND setup.ts
WHERE setup.behavior = 'install' GROUP BY 1, 2, 3
"""


def installed_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices with the app installed at the end of each hour, by install channel."""
    return marketing.installed_base(MARKETING.load(spark, data_dir))


INSTALLED_BASE_SQL = f"""
WITH changes AS ({_COMPLETE_EVENTS_SQL} AND behavior IN ('install', 'uninstall')),
reports AS (SELECT DISTINCT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end FROM changes),
states AS (
    SELECT * FROM reports JOIN changes ON ts < window_end
    QUALIFY row_number() OVER (
        PARTITION BY window_end, user_id ORDER BY ts DESC, behavior = 'install', channel
    ) = 1
)
SELECT window_end, channel, count(*) AS devices FROM states WHERE behavior = 'install' GROUP BY ALL
"""


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the combined reach and overlap, in devices, of each pair of channels."""
    return marketing.channel_audience_overlap(MARKETING.load(spark, data_dir))
