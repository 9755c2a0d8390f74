"""reelpulse: Spark jobs for an online-cinema data platform.

The package turns raw viewer events, the film catalog, accounts, community
changes, the notification outbox and container logs into dimensions, marts,
audiences, search documents and reports. Every operator is a function from
DataFrames to a DataFrame; the ``jobs`` package wires them to tables stored as
Parquet files in one folder.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value, so executors need no install."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
