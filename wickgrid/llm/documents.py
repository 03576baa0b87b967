"""Filter full documents using results computed on narrow tables.

The join key is ``identity``, a struct of the document id and a hash of its text. It distinguishes rows with null or
duplicate ids, and is never null itself, so it works in ordinary equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid.operators.joins import SizedLookup


def identity() -> Column:
    """Return the ``identity`` join key for a document table."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("identity")


def _match(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    identities = SizedLookup(keys_df.select("identity"), ["identity"]).hinted()
    return docs.join(identities, identity() == identities["identity"], how)


def semi_join_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return documents whose ``identity`` is in ``keys_df``. No text is shuffled if the keys are small enough to broadcast."""
    return _match(docs, keys_df, "left_semi")


def anti_join_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return documents whose ``identity`` is not in ``keys_df``; see :func:`semi_join_documents`."""
    return _match(docs, keys_df, "left_anti")
