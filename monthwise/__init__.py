"""monthwise: monthly statistics series on Spark.

Reads landed CSV snapshots of monthly series (or their records as a table),
picks the newest snapshot per series, cleans periods and values, derives a
year-on-year change and a three-month mean, loads a validated star schema,
and compares series side by side: pivot, gap, largest divergences.

Every step is a DataFrame function keyed by ``series_key``; the same code
handles two series or hundreds of thousands.
"""

__version__ = "0.1.0"
