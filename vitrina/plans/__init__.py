"""Business tables as DataFrame -> DataFrame functions."""
