"""Jobs: compositions of operators over one landing folder of input tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""
