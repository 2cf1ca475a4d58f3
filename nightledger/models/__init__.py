"""Statistical models of prices and bookings.

Spark aggregates the calendar into training examples or sufficient statistics for model fitting.
"""
