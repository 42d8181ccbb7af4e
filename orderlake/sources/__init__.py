"""Readers for landed inputs and the versioned table store."""
