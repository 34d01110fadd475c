"""Processors, the extension point of a replay, and the code that calls them inside tasks."""

import sys

from pyspark import cloudpickle

from backspool.processors.protocol import (
    Batch,
    FunctionProcessor,
    Identity,
    Processor,
    Response,
    StateError,
)

__all__ = [
    "Batch",
    "FunctionProcessor",
    "Identity",
    "Processor",
    "Response",
    "StateError",
]

# This package's code travels with the tasks, so that executors need no installation of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
