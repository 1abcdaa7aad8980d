"""Structured Streaming jobs.

Each job returns an unstarted writer, so the caller can run it indefinitely or with
`replay.run_available_now`. All jobs resume from their checkpoint without losing or duplicating rows.
"""
