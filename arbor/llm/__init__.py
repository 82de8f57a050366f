"""Jobs that prepare text for language-model training.

Every module holds one operator on a table of documents (or vectors, or
archived pages); ``queries`` applies them to whole tables.  Nothing else in
the package imports this subpackage.
"""
