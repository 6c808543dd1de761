"""Reusable DataFrame transformations, independent of job inputs and outputs."""
