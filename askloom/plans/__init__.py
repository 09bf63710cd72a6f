"""Job definitions. Each job reads the service's tables under ``data_dir``, writes any outputs and returns a DataFrame.

Jobs that write output take a ``workspace``, and those that use a model take ``models``. Each module has a
companion ``<module>_sql`` with independent DuckDB reference queries, which the tests compare against.
"""
