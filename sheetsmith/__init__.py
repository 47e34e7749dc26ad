"""sheetsmith: clean, check and profile film-rental spreadsheet exports with Spark.

Layers:

* ``sheetsmith.functions``  -- ``Column -> Column`` repairs and parsers (native Spark expressions).
* ``sheetsmith.operators``  -- ``DataFrame -> DataFrame`` operators: projections, profiles, data-quality rules.
* ``sheetsmith.sources``    -- readers and writers: Parquet sheet stores, CSV, JSON Lines, XLSX workbooks.
* ``sheetsmith.plans``      -- per-sheet cleaning recipes, the ETL run, loads, merges and business questions.
* ``sheetsmith.streaming``  -- Structured Streaming versions of the rental jobs.
"""

__version__ = "0.1.0"
