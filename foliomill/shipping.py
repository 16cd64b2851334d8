"""Serialize task code for executors that do not have this package installed."""

import sys
from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle


def task(func: Callable, **kwargs) -> Callable:
    """Bind ``kwargs`` to ``func`` and register its module for pickling by value, not by reference.

    ``func`` may call functions in its own module, but not in other modules of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return partial(func, **kwargs)
