"""Batch jobs that execute plans and write the results to stored tables.

Each write is a step identified by the run timestamp. Rerunning a job with the same timestamp
skips the committed steps and resumes with the remaining ones.
"""
