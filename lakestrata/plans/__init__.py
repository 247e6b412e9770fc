"""The layered models, quality checks, audits and refresh flows, composed from operators.

Model functions take DataFrames and return DataFrames. Functions ending in `_job` take a
session and a folder holding the input tables as `<name>.parquet`, and run one complete job.
"""

