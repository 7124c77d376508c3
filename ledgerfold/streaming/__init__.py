"""Structured Streaming jobs that update stored tables as new files arrive.

No watermark is set: rows can arrive months late and must still count, so state is never evicted. A
job stops after processing the available files unless its ``pace`` sets a trigger interval. When
restarted with the same ``output_dir``, it resumes from its checkpoint.
"""
