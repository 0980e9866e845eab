"""Structured Streaming: the live counting job, its tap and running totals,
and replays of archived topics through the same streaming plans."""
