"""Python functions that run on executors must not need this package installed
there: modules holding them are pickled by value, so the function travels with
the task."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
