"""DataFrame transformations.

``city`` and ``snapshot`` are ordinary key columns, so one call covers any number of snapshots.
"""
