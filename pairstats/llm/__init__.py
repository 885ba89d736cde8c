"""Text preparation for language models: filter, deduplicate, audit, mix, format and pack.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Reporting
operators return their own schema and ignore any other input columns. Operators named ``drop_...``
return the retained rows and preserve all input columns, regardless of their names.
"""
