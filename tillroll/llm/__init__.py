"""Text corpus preprocessing for language model training.

The operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns, plus
``lang`` and ``source`` for some operators; pages have ``page_id``, ``url`` and ``html``. Each
operator reads only the columns it specifies, so additional columns can have any name.
:mod:`tillroll.llm.queries` applies the operators to the tables in a directory.

Nothing else in the library depends on this package.
"""
