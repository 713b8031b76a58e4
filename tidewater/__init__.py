"""tidewater: keyed event analytics on Spark.

Operators are plain functions from DataFrame to DataFrame: routing, rolling
aggregates, time / count / session windows, watermarks with allowed lateness,
timer-driven alarms, and sources and sinks for gauge readings and text.
Named end-to-end jobs that read raw tables live in :mod:`tidewater.plans`.
"""

import sys

__version__ = "0.1.0"


def _ship_code_with_functions() -> None:
    """Pickle this package's functions by value when sent to Python workers.

    Pandas UDFs and per-partition functions defined here then run on workers
    that do not have the package installed; nothing else changes.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_functions()
