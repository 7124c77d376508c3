"""Batch jobs.

``loader`` runs an arbitrary query from settings. The subpackages contain the built-in jobs: each is
a function that takes a SparkSession and a data directory and returns a DataFrame. Jobs that write
tables also take an ``output_dir``; rerunning with the same directory resumes from its stored state.
"""
