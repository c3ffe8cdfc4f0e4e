"""Models built from historical loads: risk scores, forecasts, draft specs and proposed repairs.

The outputs never affect validation results. They help source maintainers prioritise their work.
"""
