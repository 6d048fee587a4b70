"""bidscope: analytics over real-time-bidding ad logs, built on Spark DataFrames.

The package turns raw comma-separated ad logs into a typed table, reports request
funnels, auctions, deliveries and money per region, app or channel, enriches events
from an app dictionary and stored reverse-geocoding replies, and builds weighted tag
profiles per device.

Layout:
  functions/  Column expressions (number parsing, device ids, measures, tag rules)
  sources/    readers of logs and side files, and the report writers
  operators/  DataFrame -> DataFrame building blocks (reports, lookups, tags, ids)
  plans/      named jobs that read a data folder and return a result DataFrame
  streaming/  Structured Streaming versions of the running reports
"""

__version__ = "0.1.0"
