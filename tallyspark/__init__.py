"""Retail order-line analytics on Spark DataFrames.

The package turns a raw table of retail order lines into cleaned sales lines and
from there into profiles, roll-ups, rankings, anomaly flags, forecasts and
rule-based advice.  Every operator takes and returns Spark DataFrames, so the
work is planned by Catalyst and runs wherever the session runs.

Layout:

* ``sources``    - readers for the raw tables, uploaded CSV files and report sinks
* ``functions``  - column expressions shared by the operators (parsing, calendar)
* ``operators``  - DataFrame-in, DataFrame-out building blocks
* ``plans``      - named end-to-end jobs that read a data folder and return a result
* ``streaming``  - Structured Streaming versions of the cleaning and daily roll-up
"""

__version__ = "0.1.0"
