"""Structured Streaming jobs that keep tables current as rows arrive.

All read append-only folders of Parquet files (new files are new rows), publish
a whole new version after each batch and keep their progress in a checkpoint, so
a restart resumes where it stopped and a repeated batch changes nothing.
"""

from labtally.streaming.live_bookings import start_live_bookings
from labtally.streaming.live_ratios import live_ratios, start_live_ratios
from labtally.streaming.live_scorecard import live_scorecard, start_live_scorecard
from labtally.streaming.versions import VersionedTable

__all__ = ["VersionedTable", "live_ratios", "live_scorecard", "start_live_bookings", "start_live_ratios", "start_live_scorecard"]
