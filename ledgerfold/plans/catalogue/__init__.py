"""Jobs that run and inspect the catalogue of summary jobs defined in the ``job_specs`` table."""
