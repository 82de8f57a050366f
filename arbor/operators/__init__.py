"""Reusable DataFrame operators: flattening, reductions, link resolution."""
