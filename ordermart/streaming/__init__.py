"""Structured Streaming jobs: live hourly revenue and the continuous fact load."""
