"""Shipping task-side Python functions to executors.

Functions run by ``mapInPandas`` / ``applyInPandas`` are normally pickled by
reference, which needs this package installed on every executor. Modules
registered here are pickled by value instead, so a job also runs on a cluster
where only PySpark, pandas and NumPy are installed.
"""

from __future__ import annotations

import types

from pyspark import cloudpickle


def ship_by_value(module: types.ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
