"""Make functions that run inside Python tasks independent of executor installs.

Functions passed to ``mapInPandas`` or ``applyInPandasWithState`` are
pickled; by default a function of an importable module is pickled by
reference, and an executor without this package fails to load it.
Registering a module for pickling by value sends the code itself.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
