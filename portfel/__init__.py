"""portfel: stock-portfolio analytics on Spark.

Turns brokerage order exports and exchange quote sheets into typed tables,
reports average-cost profit, fees and tax per position and portfolio, and
projects the after-fee, after-tax return of analyst price targets.

Every operator is a function from DataFrames to a DataFrame built from native
Spark column expressions, so Catalyst plans the work and it scales with the
number of files, accounts and instruments.
"""

__version__ = "0.1.0"
