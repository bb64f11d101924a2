"""forumflow: Spark jobs that turn captured forum responses into clean post tables.

The input is a table (or stream) of raw HTTP responses captured by a crawler: JSON
listings, HTML listings and detail pages of four forum feed profiles. The jobs resolve
retries, expand listings into items, normalise dates, counters, authors and URLs, cut
each feed where a crawler would have stopped, keep the first occurrence of every post,
join in the text of detail pages, report coverage and export CSV.
"""

from forumflow.session import build_session, checkpoint_dir
from forumflow.sources.tables import Tables, load_tables

__all__ = ["Tables", "build_session", "checkpoint_dir", "load_tables"]
