"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text``. Unless documented otherwise:

- null text is treated as empty, and texts are loaded whole, so the longest must fit in a task's memory;
- every input row is a separate document, even if its id is null or duplicated;
- other columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces empty output.

Nothing else in the library depends on this package.
"""
