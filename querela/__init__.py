"""querela: a Spark-native complaint warehouse.

Turns delivered customer-complaint records into a checked star schema, a wide
table and monthly reports.  Every job is a plain function from DataFrames to
DataFrames (or from paths to written tables), so it runs unchanged from a
laptop session to a large cluster.

Subpackages:

* ``functions`` - column rules shared by every job: lenient dates, numbers,
  flags, text tidying and rounding.
* ``sources``   - reading the raw tables and delivered CSV files, writing
  Parquet tables and catalog namespaces.
* ``operators`` - reusable relational building blocks: dense numbering,
  de-duplication, cleaning, integrity checks, name conforming, change merging.
* ``plans``     - the warehouse itself: star schema, wide table, marts,
  dashboard reports and the end-to-end refresh.
* ``streaming`` - Structured Streaming versions of intake, de-duplication and
  the live scorecard.
"""

__version__ = "0.1.0"
