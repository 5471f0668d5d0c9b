"""DataFrame-to-DataFrame operators of the receivables reports."""
