"""Jobs that run on a folder of Parquet tables: each is ``query(spark, data_dir) -> DataFrame``.

Queries that write output use a new scratch folder and return the data read back from it.
The ``*_SQL`` constant next to a query is its DuckDB equivalent; the tests compare their results.
"""

from datetime import datetime

# Fixed reference timestamp that keeps query results reproducible.
AS_OF = datetime(2024, 7, 1)
