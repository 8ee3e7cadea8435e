"""Structured Streaming jobs that keep the marts and staging tables current as files arrive."""
