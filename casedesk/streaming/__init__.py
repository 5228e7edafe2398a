"""Structured Streaming jobs that incrementally update the desk's tables.

Data can arrive days late and must not be dropped, so no job sets a watermark. State grows with
the number of distinct rows seen and is stored on disk. Each job has its own directory for its
checkpoint and tables; restarting with the same directory resumes from the checkpoint.
"""
