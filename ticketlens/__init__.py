"""ticketlens: ticket resale market analytics on Apache Spark.

Turns landed marketplace responses (listing and catalog XML, news search pages)
into typed tables and computes asking-price statistics per game, seating
section and days before the game, tier roll-ups and news coverage counts.

Layout:
  functions/  column expressions (parsing, cleaning, labels, text matching)
  sources/    table access, response parsing, table storage and export
  operators/  DataFrame -> DataFrame analytics (prices, catalog, quality, news)
  plans/      runnable jobs of (spark, data_dir) that read tables and store results
  streaming/  Structured Streaming jobs over landed responses and listings
"""

__version__ = "0.1.0"
