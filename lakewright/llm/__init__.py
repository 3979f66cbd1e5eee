"""Prepare a text corpus for language-model training: filter, deduplicate, repair, tokenize, pack and archive.

All operators read the ``doc_id`` (integer) and ``text`` columns of their input and follow these conventions:

* Reports have one row per input row. Duplicate rows, duplicate ids and null ids get no special handling.
* Null text is treated as an empty string. Each document is processed as a whole and must fit in a task's memory.
* Other columns never affect the result, regardless of name. Reports omit them, and filters pass them through unchanged.
* Empty input produces an empty result.

Nothing else in the library depends on this package.
"""
