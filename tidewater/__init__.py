"""tidewater: change-data-capture reporting on Spark.

Turns batches or streams of database change events into current-state
tables, builds declaratively defined SQL domain tables on top of them with
quality checks and quarantine, and answers reporting questions such as
age-banded incident counts and period-on-period trends.  Everything is
expressed with DataFrames, Spark SQL and Structured Streaming.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
