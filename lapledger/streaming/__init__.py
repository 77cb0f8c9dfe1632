"""Streaming ingestion of source results from a file feed.

Each ``start_*`` function runs one stream over a landing folder; its trigger determines how long.
The jobs exported here process the new files in ``feed_dir`` and stop. Without a ``feed_dir``, they
backfill the stream from the stored ``src_results``.
"""

from lapledger.streaming.current import stream_team_standings, stream_upsert_results
from lapledger.streaming.monitor import stream_feed_monitor
from lapledger.streaming.routing import stream_route_results

__all__ = [
    "stream_feed_monitor",
    "stream_route_results",
    "stream_team_standings",
    "stream_upsert_results",
]
