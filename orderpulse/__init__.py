"""Order-backlog and intraday-billing analytics on Spark.

The library reads the landed order and hourly billing feeds of any number of
distribution sites, keeps each site's newest complete snapshot as its current
backlog, and publishes backlog KPIs, deadline and item-type breakdowns, status
rankings, hourly net sales and running totals, feed audits and exports. All
work is expressed with the DataFrame API so Catalyst and adaptive execution
plan it; Python runs only on the driver to build plans.
"""

__version__ = "0.1.0"
