"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* Null text is treated as empty, and a null ``doc_id`` is passed through unchanged.
* Each row is a separate document, so identical rows are treated like any other duplicates.
* Empty input produces an empty result with the usual schema.
* Text is never truncated. Task memory scales only with the longest text in the task.
* Reports return ``doc_id`` plus their own columns, and filters preserve the input columns.
  Extra input columns therefore never cause name collisions.
"""
