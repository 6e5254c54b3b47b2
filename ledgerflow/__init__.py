"""ledgerflow: retail-banking analytics as Spark DataFrame jobs.

Raw customer, account, transaction, loan, fraud-alert and KYC/AML tables are
cleaned, rolled up into a customer 360 dimension and a transaction fact,
and turned into finance, credit-risk and engagement marts, type 2 history
and data-quality reports. Everything is expressed with native Spark
expressions so Catalyst can prune, push down and plan the work.
"""

__version__ = "0.1.0"
