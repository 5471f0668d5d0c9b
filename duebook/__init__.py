"""duebook: receivables analytics on Spark.

Cleans hotel (stay) and travel (non-stay) booking ledgers, reconciles client
identities, and reports what is owed: outstanding by client, month and ageing
bucket, on-account netting, fiscal periods and month-to-date collections.
"""

__all__ = []
