"""Prepare text corpora for language-model training: extraction, filtering, deduplication, mixing and packing.

Documents have the columns ``doc_id`` and ``text``, pages have ``page_id`` and ``html``, and vectors have
``vec_id`` and ``embedding``. All operators handle edge cases the same way:

* Rows are keyed by id. Rows with a null id are dropped. Duplicate ids are deduplicated by keeping the row
  whose content sorts last.
* Null text is treated as an empty string. Texts are never truncated.
* Extra columns pass through operators that return their input rows and are ignored by the others. An input
  column with the same name as an output column is overwritten.
* Empty input produces an empty result with the usual schema.
"""
