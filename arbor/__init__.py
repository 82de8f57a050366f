"""arbor: Spark jobs that load threaded discussion data and report on it.

Three raw inputs describe a discussion community: JSON-lines crawls of pages
with their post and reply trees, CSV rows of comment text, and Parquet rows of
post metadata.  The loaders in :mod:`arbor.plans.loads` turn them into the
typed tables ``comment_info``, ``comment_text`` and ``post_meta``; the report
modules in :mod:`arbor.plans` answer questions over those tables.  Everything
is expressed with DataFrame and SQL operators so Catalyst can prune, push down
and plan the work across a cluster.
"""

__version__ = "0.1.0"
