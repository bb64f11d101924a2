"""Column functions: cleaning of text, dates, counters, URLs, JSON values and markup."""
