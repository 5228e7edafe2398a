"""Predictive models for planning the desk's workload.

Each model is trained on data available at a cutoff date and makes predictions for the period after
it. The actual outcome is returned alongside the prediction wherever it is already known.
"""
