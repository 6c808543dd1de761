"""Batch jobs. Each takes a session and the location of its inputs and returns a DataFrame.

Each module has a companion ``*_sql`` module with reference implementations in plain SQL, which are
not designed to scale. The tests compare each job's output against its reference query.
"""
