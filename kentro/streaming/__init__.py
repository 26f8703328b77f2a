"""Streaming jobs over file sources. Each function starts a job and returns its query.

A *delivery* is the set of rows with the same ``batch_no``. Its files should appear in the input
directory atomically, for example by moving in their subdirectory. If a delivery arrives in parts,
late points are processed as the next points, and duplicate rows still count once. Results are step
tables in the output directory (see ``kentro.sources.steps``), so they are written exactly once
across restarts.
"""
