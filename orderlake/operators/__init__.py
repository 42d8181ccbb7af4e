"""Reusable distributed operators: skew-aware joins, global ranks, top-n,
exact duplicate handling, sketches and connected components."""
