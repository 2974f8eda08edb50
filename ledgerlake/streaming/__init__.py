"""Structured Streaming versions of the file-driven loads."""

from ledgerlake.streaming.alerts import delivery_alerts
from ledgerlake.streaming.confirmations import unconfirmed_fills
from ledgerlake.streaming.feeds import feed_stream_load, stream_positions_load, stream_statement_lines
from ledgerlake.streaming.mail import stream_mail_attachments
from ledgerlake.streaming.quotes import stream_security_prices

__all__ = [
    "delivery_alerts",
    "feed_stream_load",
    "stream_mail_attachments",
    "stream_positions_load",
    "stream_security_prices",
    "stream_statement_lines",
    "unconfirmed_fills",
]
