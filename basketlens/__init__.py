"""Promotion analytics on Spark.

From a grocery retailer's purchase lines, product catalog, household
demographics and in-store exposure feeds, this package prepares clean
purchase lines, segments households, estimates price elasticities and demand
drivers per category and segment, scores candidate offers, allocates a fixed
discount budget and builds report tables.  Every operator takes and returns
Spark DataFrames so the work is planned by Catalyst and runs distributed.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
