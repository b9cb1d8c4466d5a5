"""ordermart: a Spark-native warehouse for online retail orders.

Order lines arrive as JSON messages on a topic; product and user documents are
pulled from a store API.  ordermart lands them into a star schema (product,
user, calendar and category dimensions plus a sales fact table), skipping
duplicates and quarantining bad rows, and builds the marts and dashboard
panels that sit on top: customer lifetime value and segments, product
rankings, daily sales and live hourly revenue per category.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own relational operators, shared by batch backfills and Structured
Streaming jobs.
"""

__version__ = "0.1.0"
