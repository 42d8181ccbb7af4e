"""Structured Streaming jobs over landed order lines and profile responses.

Every job reads a file stream, runs with ``trigger(availableNow=True)`` so it
consumes what has landed and stops, keeps its progress in a checkpoint under
the shared folder, and writes through the versioned table store keyed by the
micro-batch id, so a restarted batch replaces its own earlier attempt instead
of adding to it.
"""
