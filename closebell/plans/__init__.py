"""Job entry points. Each takes a SparkSession and the ``source`` directory of raw feeds and returns a DataFrame.

Jobs that write files or tables take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory has SQL reference implementations of most jobs, used by the tests.
"""
