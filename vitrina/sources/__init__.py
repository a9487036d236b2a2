"""Declared-schema readers, landing, file exports and database loads."""
