"""shelfwise: retail sales and inventory analytics on Spark.

Raw product, site, sales and stock extracts are standardised into a typed
trusted layer, enriched into wide serving tables and summarised into monthly,
weekday, popularity, outlier and stock-out reports.  Planning jobs turn a
baseline demand plan into whole-item demand, roll projected stock forward and
derive forecasts and restock amounts.  Every job is a DataFrame function, so
Catalyst sees the whole plan and the work runs on the executors.
"""

__version__ = "0.1.0"
