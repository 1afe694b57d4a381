"""Clickstream analytics on Spark.

Clicks arrive as JSON records on a topic, are landed as JSON-lines text and
stored as tables. The jobs in this package locate each click by a
longest-prefix IPv4 match, link cookies to people, count clicks by referrer
host and day, continent, country, city, gender and birth year, append the
counts to report tables, and answer the dashboard queries over the stored
report history. Every operator is a DataFrame-to-DataFrame function built
from native Spark expressions.
"""

__version__ = "0.1.0"
