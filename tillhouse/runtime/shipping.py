"""Serialization of Python task code for executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so its functions are serialized with tasks.

    Executors then do not need the module's package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
