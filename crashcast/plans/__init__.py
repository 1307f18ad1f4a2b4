"""Jobs: dashboard reports, ingestion, training and quality checks.

Each module holds DataFrame-level functions (inputs in, result out) and
``run_*`` functions that read the stored tables under a base folder and
apply them with the job's default parameters.
"""
