"""Structured Streaming jobs that keep results current between daily runs.

Each takes a streaming DataFrame and a dedicated folder, and returns a `StreamJob`. None uses a watermark, because
events can arrive years late and must still be processed.
"""
