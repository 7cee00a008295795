"""Make Python code that runs on executors travel with the job.

Functions given to ``mapInPandas`` / ``applyInPandas`` are pickled by value
instead of by module reference, so executors need no installed copy of this
package (on a cluster one would otherwise pass it with ``--py-files``).
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
