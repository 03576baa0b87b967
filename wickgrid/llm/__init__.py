"""Text preprocessing for language model training: filtering, deduplication, decontamination, mixing and encoding.

Documents have the columns ``doc_id, text, lang, source, n_chars`` and pages have ``page_id, url, html``. Nothing else
in the library depends on this package.
"""
