"""The jobs: each public function named after a report or pipeline step takes
``(spark, tables_dir)`` and returns a DataFrame; the functions they build on
take and return DataFrames."""
