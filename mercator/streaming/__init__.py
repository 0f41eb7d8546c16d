"""Structured Streaming: keeping the fact and monthly totals current as files land."""
