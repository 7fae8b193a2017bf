"""Jobs over stored tables: each reads its inputs from a table location and returns its result.

Every job takes ``(spark, location)``, where ``location`` is the folder that
holds the Parquet tables.  The jobs only load, wire operators together and
hand back the lazy result; writing is left to the caller.
"""
