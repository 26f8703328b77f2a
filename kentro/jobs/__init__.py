"""Batch jobs that read input paths and write to an output directory, run via ``python -m kentro``.

Each job writes every result to a subdirectory of its output path, never overwrites existing
results, and returns its main result as persisted.
"""
