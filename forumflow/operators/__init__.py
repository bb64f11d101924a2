"""DataFrame operators: listings, records, filters, page cutoffs, dedup, joins and reports."""
