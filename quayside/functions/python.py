"""Extension point for custom extractors implemented as Python UDFs."""

from __future__ import annotations

import inspect
import pickle
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark import cloudpickle
from pyspark.sql.functions import udf
from pyspark.sql.types import DataType

from quayside.functions.extractors import Extractor


def make_serializable(function: Callable) -> Callable:
    """Return a copy of a function that runs on workers which cannot import its module.

    Spark pickles a module-level function by reference. The copy is pickled by value instead, along
    with the helpers and constants it uses from the same module. Other modules that it imports,
    and functions that cannot be pickled by value, must be installed on the workers.
    """
    module = inspect.getmodule(
        function.func if isinstance(function, partial) else function
    )
    if module is None or module.__name__ in cloudpickle.list_registry_pickle_by_value():
        return function
    cloudpickle.register_pickle_by_value(module)
    try:
        return pickle.loads(cloudpickle.dumps(function))
    except (pickle.PicklingError, TypeError):
        return function
    finally:
        cloudpickle.unregister_pickle_by_value(module)


def python_extractor(
    function: Callable[[str], Any], result_type: DataType | str
) -> Extractor:
    """Wrap a Python function that takes a string as a UDF extractor with the given result type.

    A function that returns several fields declares a struct type and returns a tuple, a dict or
    None. Input is transferred in Arrow batches; null input returns null without calling it.
    """
    serializable_function = make_serializable(function)

    def extract(text):
        return None if text is None else serializable_function(text)

    extract.__name__ = getattr(function, "__name__", "extract")
    return lambda text: udf(extract, result_type, useArrow=True)(text)
