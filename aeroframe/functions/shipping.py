"""Shipping Python code that runs inside tasks along with the tasks themselves."""

from __future__ import annotations

import types


def ship_by_value(module: types.ModuleType) -> None:
    """Pickle ``module``'s functions and classes by value when tasks are serialised.

    Code that runs in Python workers (data source readers, pandas UDFs) then
    reaches executors whether or not this package is installed there.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
