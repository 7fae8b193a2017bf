"""Issue-tracker and contributor analytics as Spark DataFrame jobs.

The package turns event archives, landed API pages and application tables into
labelled corpora, a difficulty classifier, current table state and per-user
recommendations and rewards.  Every operator is a ``DataFrame -> DataFrame``
function; ``issuelab.plans`` wires them to tables stored as Parquet.
"""

__version__ = "0.1.0"
