"""Shipping Python code that runs inside Spark tasks.

Functions handed to ``mapInPandas`` are pickled on the driver. A function
defined in an installed module is pickled by reference, which fails on
workers where this package is not installed. Modules that define such
functions register themselves here so their functions travel by value.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
