"""Predefined queries over a folder of input tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Date-dependent queries also take
``as_of``. Queries that write data take ``output``, which defaults to a new folder under
``spark.checkpoint.dir``. The ``sql`` folder has plain SQL equivalents of those with exact results.
"""

from datetime import date

DEFAULT_AS_OF = date(2024, 1, 1)

# The three fiscal years before DEFAULT_AS_OF.
DEFAULT_FIRST_DAY = date(2021, 1, 1)
DEFAULT_LAST_DAY = date(2023, 12, 31)
