"""Structured Streaming jobs that keep bar tables and forecasts current as lines arrive."""
