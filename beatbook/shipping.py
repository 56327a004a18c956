"""Ship task code to executors that do not have the library installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the functions and classes of a module or package by value, so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
