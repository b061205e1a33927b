"""Structured Streaming jobs over the request feed.

Each job takes a streaming DataFrame of request rows (request_id, event_ts,
received_ts, line), writes to folders it is given and keeps a checkpoint, so
that a stopped job resumes where it stopped without losing or repeating rows.
"""
