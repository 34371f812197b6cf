"""Text corpus preprocessing for language model training.

Operators read documents from the ``doc_id`` and ``text`` columns. Those that return documents pass
through all other columns, except that an added column replaces any input column of the same name.
``queries`` connects each operator to a directory of tables.
"""
