"""Reading the receivables extracts and writing tables, snapshots and reports."""
