"""Batch jobs, organized by business domain.

Each module has two layers. Transformations take and return DataFrames and are independent of paths. Jobs take
a session and a data directory, apply the transformations to its tables and return the result. Jobs that write
output use ``output_dir`` if given, or a new directory under the session's checkpoint directory otherwise.
"""
