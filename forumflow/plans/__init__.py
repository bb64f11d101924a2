"""Whole jobs: the four collect jobs, crawl reports, exports and post analytics."""
