"""greenmiles: green-commute analytics as Spark DataFrame jobs.

Trips people log by app or chat become validated, de-duplicated trips with
CO2 savings; those feed points, streaks, badges, wallets and the city,
zone, employer and commuter reports. Every operator takes and returns
DataFrames and answers for all commuters at once.
"""

__version__ = "0.1.0"
