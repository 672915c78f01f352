"""Make this package's executor-side Python available to Python workers.

Functions run by pandas UDFs and ``mapInPandas`` are normally pickled by
reference, which needs the package installed on every executor.  Registering a
module for pickling by value ships its code with the task instead, so a job
works whether or not the package was distributed with ``--py-files``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
