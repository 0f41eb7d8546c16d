"""Readers, landing validation and the persistent table store."""
