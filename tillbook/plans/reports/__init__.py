"""Datasets for each visual and page of the sales report.

Every report is a function of a `SalesModel`, so the same code runs on input tables or a stored
model, with or without filters and a security policy.
"""
