"""Structured Streaming jobs that keep staging, history and facts current as data lands."""
