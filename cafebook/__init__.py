"""cafebook: Spark jobs for the data of a network of community cafés.

Event calendars and per-session announcement queues, membership sign-ups,
the idea box with its rolling quota (batch and streaming), interface
language resolution, access-code audits, and markup cleaning over page
collections. Operators are plain functions over DataFrames built from
native Spark expressions; `cafebook.plans` holds runnable jobs and
`cafebook.streaming` their continuous forms.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Let executors run this package's Python code without installing it:
    functions defined here are pickled with their code rather than by module
    reference. A cluster that installs the package on executors is
    unaffected."""
    try:
        from pyspark import cloudpickle
        import sys
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_by_value()
