"""The desk's business rules as logical plans: functions from a `Desk` to a DataFrame.

Nothing here runs a job or writes a file.
"""
