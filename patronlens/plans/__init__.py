"""End-to-end batch jobs.

Each job takes its inputs (paths, table names or DataFrames) and an output path. It publishes all its
files in a single release, saves its counts and fitted parameters as metadata (``notes``), and returns its main table.
Open the output path with :class:`patronlens.sources.store.Store` to read the results later.
"""
