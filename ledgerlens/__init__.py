"""ledgerlens: customer analytics for retail-banking feeds on Apache Spark.

The library turns four raw feeds (customer master extracts, product enrollment
extracts, CRM interactions and transaction history) into a star schema with
Type 2 history and one profile row per customer.  Everything is expressed as
DataFrame transformations so that Catalyst can prune, push down and plan the
work; the packages are layered:

* ``functions``  - column expressions (cleansing, keys, dates, money)
* ``operators``  - generic DataFrame operators (SCD2 history, as-of joins,
  calendars, data-quality checks, connected components, sequences)
* ``sources``    - declared feed schemas, delimited files, table publishing and
  the versioned table store used for history and streaming state
* ``plans``      - the banking model: staging, dimensions, facts, the customer
  profile, reports, the quality gate and the daily build
* ``streaming``  - Structured Streaming jobs over landing folders
"""

__version__ = "0.1.0"
