"""Score toxicity with k-nearest neighbours, returning the nearest labelled examples as evidence for each score.

Texts are TF-IDF vectors over the words and stems selected as predictive of the toxic label. A few abusive words make a
long text toxic, so with the full vocabulary its neighbours would just be texts on the same topic. Text length only adds
to the vector norm, as an extra dimension, which distinguishes an isolated word in a book from an insult in a comment.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickgrid.llm.batches import map_texts
from wickgrid.llm.block_max import BlockMaxIndex
from wickgrid.llm.collisions import SimilaritySettings
from wickgrid.llm.labels import sample_labels
from wickgrid.llm.logistic import fit_platt_scaling, sigmoid
from wickgrid.llm.shingles import (
    make_minhash_multipliers,
    build_shingle_set,
    signature,
    hash_words,
)
from wickgrid.operators.joins import SizedLookup
from wickgrid.sources.scratch import stage, stage_with_metrics, workspace

_WORD_PATTERN = re.compile(r"\w+")
# Stems are fixed-length word prefixes. They pool the counts of inflected forms without a language-specific stemmer.
_STEM_LENGTHS = (5, 7)
_N_FOLDS = 5
_FAMILY_SHINGLE_WORDS = 8
_NEAR_DUPLICATE_SIMILARITY = SimilaritySettings()
_SCORE_SCHEMA = "score double, n_neighbours int, evidence array<struct<doc_id: long, toxic: boolean, similarity: double>>"


@dataclass(frozen=True)
class NeighbourSettings:
    """Model size limits, feature selection thresholds and voting parameters.

    The index sent to every task holds at most ``max_examples`` labelled documents and ``max_terms`` terms. A term is
    selected if its log-likelihood ratio is at least ``min_evidence`` and its odds of being toxic exceed ``min_lift``
    times the baseline. The nearest ``n_neighbours`` vote, weighted by similarity, and ``n_evidence`` are reported.
    """

    max_examples: int = 30_000
    max_terms: int = 4_096
    min_evidence: float = 4.0
    min_lift: float = 8.0
    n_neighbours: int = 15
    n_evidence: int = 3


def _count_words(text: bytes) -> Counter[str]:
    return Counter(_WORD_PATTERN.findall(text.decode(errors="replace").casefold()))


def _prefix_stems(word: str) -> list[str]:
    return [
        f"{word[:stem_length]}*"
        for stem_length in _STEM_LENGTHS
        if len(word) > stem_length
    ]


def _with_stems(words: Column) -> Column:
    """Append the distinct stems, as defined by :func:`_prefix_stems`, to an array of distinct words."""

    def extract_stems(stem_length: int) -> Column:
        long_words = F.filter(words, lambda word: F.length(word) > stem_length)
        return F.transform(
            long_words, lambda word: F.concat(word.substr(1, stem_length), F.lit("*"))
        )

    return F.concat(
        words,
        *(
            F.array_distinct(extract_stems(stem_length))
            for stem_length in _STEM_LENGTHS
        ),
    )


def _extract_example_features(text: bytes) -> tuple[int, np.ndarray, list[str]]:
    word_hashes = hash_words(text)
    min_shingle = build_shingle_set(word_hashes, _FAMILY_SHINGLE_WORDS)[:1]
    shingles = build_shingle_set(word_hashes, _NEAR_DUPLICATE_SIMILARITY.shingle_words)
    return (
        int(min_shingle.view(np.int64).sum()),
        shingles.view(np.int64),
        list(_count_words(text)),
    )


def _find_near_duplicates(family: pa.Table) -> pa.Table:
    """Return ``doc_id, text_hash`` of rows whose full ``shingles`` set nearly duplicates an earlier retained row's."""
    family = family.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    shingle_sets = [
        shingles.values.to_numpy().view(np.uint64) for shingles in family["shingles"]
    ]
    multipliers = make_minhash_multipliers(_NEAR_DUPLICATE_SIMILARITY.n_coordinates)
    min_collisions = _NEAR_DUPLICATE_SIMILARITY.min_collisions()
    signatures = np.array(
        [signature(shingles, multipliers) for shingles in shingle_sets]
    )

    def meets_jaccard_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        n_common = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * n_common >= _NEAR_DUPLICATE_SIMILARITY.percent * (
            len(left) + len(right) - n_common
        )

    is_retained = np.zeros(len(shingle_sets), bool)
    for index, shingles in enumerate(shingle_sets):
        retained = np.flatnonzero(is_retained)
        candidates = retained[
            (signatures[retained] == signatures[index]).sum(axis=1) >= min_collisions
        ]
        is_retained[index] = not any(
            meets_jaccard_threshold(shingles, shingle_sets[other])
            for other in candidates
        )
    return family.select(["doc_id", "text_hash"]).filter(~is_retained)


def _select_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labelled examples and drop near-duplicates, which would make all their words look predictive.

    A ``family`` is a group of texts with the same minimum shingle hash. That may just be a shared passage, so it serves
    only as a blocking key for choosing which texts to compare.
    """
    sampled = docs.join(
        F.broadcast(sample_labels(labels, "toxic", docs, limit)), "doc_id"
    )
    features = map_texts(
        sampled,
        "text",
        _extract_example_features,
        "family long, shingles array<long>, words array<string>",
    )
    doc_key = ["doc_id", "text_hash"]
    blocking_key = ["family", "label"]
    by_shingle_set = features.groupBy(*blocking_key, F.xxhash64("shingles"))
    distinct = stage(
        by_shingle_set.agg(F.min(F.struct(*doc_key)).alias("first")).select(
            *blocking_key, "first.*"
        )
    )

    def lookup_feature(keys_df: DataFrame, column: str) -> DataFrame:
        rows = features.select(*doc_key, *blocking_key, column)
        return rows.join(
            F.broadcast(keys_df.select(*doc_key)), doc_key, "left_semi"
        ).dropDuplicates(doc_key)

    candidates = distinct.join(
        F.broadcast(distinct.groupBy(*blocking_key).count().where("count > 1")),
        blocking_key,
    )
    by_block = lookup_feature(candidates, "shingles").groupBy(*blocking_key)
    duplicates = by_block.applyInArrow(
        _find_near_duplicates, features.select(*doc_key).schema
    )
    deduplicated = lookup_feature(
        distinct.join(F.broadcast(duplicates), doc_key, "left_anti"), "words"
    )
    return deduplicated.select(
        *doc_key, "words", "label", F.pmod("family", F.lit(_N_FOLDS)).alias("fold")
    )


def _log_likelihood_ratio(
    n_toxic: Column, n_clean: Column, toxic_rate: float, settings: NeighbourSettings
) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against the overall rate, or 0 if its lift is too low."""

    def class_contribution(count: Column, rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / ((n_toxic + n_clean) * rate))
        ).otherwise(0.0)

    has_min_lift = n_toxic * (1 - toxic_rate) > settings.min_lift * n_clean * toxic_rate
    return F.when(
        has_min_lift,
        class_contribution(n_toxic, toxic_rate)
        + class_contribution(n_clean, 1 - toxic_rate),
    ).otherwise(0.0)


def _training_count_aggs() -> dict[str, Column]:
    """Build toxic and clean row counts with each fold held out. The last fold is empty, so it counts all rows."""
    return {
        f"{name}_{fold}": F.count_if(
            (F.col("label") == label) & (F.col("fold") != fold)
        )
        for fold in range(_N_FOLDS + 1)
        for name, label in [("toxic", True), ("clean", False)]
    }


def _select_terms(
    examples: DataFrame, class_counts: dict[str, int], settings: NeighbourSettings
) -> tuple[dict, np.ndarray]:
    """Return the vocabulary of predictive terms, with a selection mask per training split and one for all examples."""
    fold_scores = []
    for fold in range(_N_FOLDS + 1):
        n_toxic = class_counts[f"toxic_{fold}"]
        n_clean = class_counts[f"clean_{fold}"]
        toxic_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
        fold_scores.append(
            _log_likelihood_ratio(
                F.col(f"toxic_{fold}"), F.col(f"clean_{fold}"), toxic_rate, settings
            )
        )
    postings = examples.select(
        "label", "fold", F.explode(_with_stems(F.col("words"))).alias("term")
    )
    term_counts = postings.groupBy("term").agg(
        *(count.alias(name) for name, count in _training_count_aggs().items())
    )
    scored = term_counts.select(
        "term", F.array(*fold_scores).alias("evidence")
    ).withColumn("best", F.array_max("evidence"))
    ranked = scored.where(F.col("best") >= settings.min_evidence).orderBy(
        F.desc("best"), "term"
    )
    top_terms = ranked.limit(settings.max_terms).collect()
    term_masks = (
        np.array([row["evidence"] for row in top_terms]).reshape(-1, _N_FOLDS + 1).T
        >= settings.min_evidence
    )
    return {row["term"]: term_id for term_id, row in enumerate(top_terms)}, term_masks


def _count_terms(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    prefix_length = min(_STEM_LENGTHS)
    prefixes = {term[:prefix_length] for term in vocabulary}

    def vectorize(text: bytes) -> tuple[list[int], list[int], int]:
        word_counts = _count_words(text)
        term_counts = Counter()
        for word in [word for word in word_counts if word[:prefix_length] in prefixes]:
            term_counts.update(
                {
                    vocabulary[term]: word_counts[word]
                    for term in (word, *_prefix_stems(word))
                    if term in vocabulary
                }
            )
        term_ids = sorted(term_counts)
        return (
            term_ids,
            [term_counts[term_id] for term_id in term_ids],
            word_counts.total(),
        )

    return map_texts(
        docs, "text", vectorize, "terms array<int>, counts array<int>, n_words long"
    )


def _compute_idf(vectors: DataFrame, n_terms: int) -> np.ndarray:
    doc_frequencies = np.zeros(n_terms)
    for term, count in (
        vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_frequencies[term] = count
    return np.log((vectors.count() + 1) / (doc_frequencies + 1)) + 1


class KnnScorer:
    """A k-nearest-neighbour scorer over examples ``doc_id, label, terms, counts, n_words`` as unit TF-IDF vectors.

    Terms with an ``idf`` of 0 are ignored. Each word adds 1, the minimum term weight, to the squared norm.
    """

    def __init__(self, examples: pa.Table, idf: np.ndarray, n_neighbours: int):
        self._idf, self._n_neighbours = idf, n_neighbours
        self._ids = examples["doc_id"].to_numpy()
        self._labels = examples["label"].to_numpy()
        terms, counts = (
            examples[name].combine_chunks() for name in ("terms", "counts")
        )
        rows, terms = (
            terms.value_parent_indices().to_numpy(),
            terms.flatten().to_numpy(),
        )
        weights = self._weigh(terms, counts.flatten().to_numpy())
        rows, terms, weights = (
            values[weights > 0] for values in (rows, terms, weights)
        )
        norms = np.sqrt(
            np.bincount(rows, weights**2, len(examples))
            + examples["n_words"].to_numpy()
        )
        self._index = BlockMaxIndex(terms, rows, weights / norms[rows], len(idf))

    def _weigh(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (1 + np.log(counts)) * self._idf[terms]

    def vote(
        self, terms: list[int], counts: list[int], n_words: int
    ) -> tuple[list[float], list[tuple]]:
        """Return the toxic vote as a share of the maximum possible, and each neighbour's ``doc_id, label, cosine``.

        The share is given with and without the length penalty, so calibration can learn how much text length matters.
        """
        if (
            not terms
            or not (weights := self._weigh(np.array(terms), np.array(counts))).any()
        ):
            return [0.0, 0.0], []
        norm = np.sqrt(weights @ weights + n_words)
        nearest, cosines = self._index.nearest(
            np.array(terms), weights / norm, self._n_neighbours
        )
        labels = self._labels[nearest]
        vote_share = cosines @ labels / self._n_neighbours
        neighbours = list(
            zip(self._ids[nearest].tolist(), labels.tolist(), cosines.tolist())
        )
        return [vote_share, vote_share * norm / np.linalg.norm(weights)], neighbours

    def vote_on(
        self, vectors: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, list[list[tuple]]]:
        """Apply :meth:`vote` to each ``terms, counts, n_words`` row and return the vote matrix and the neighbours."""
        results = list(
            map(
                self.vote,
                *(vectors[name].to_pylist() for name in ("terms", "counts", "n_words")),
            )
        )
        return np.reshape([shares for shares, _ in results], (-1, 2)), [
            neighbours for _, neighbours in results
        ]


def _calibrate_votes(
    examples: pa.Table, idf: np.ndarray, term_masks: np.ndarray, n_neighbours: int
) -> np.ndarray:
    """Fit Platt scaling on out-of-fold votes, using only terms selected without the held-out fold to avoid leakage."""
    folds = examples["fold"].to_numpy()
    votes = np.zeros((len(examples), 2))
    for fold in range(_N_FOLDS):
        scorer = KnnScorer(
            examples.filter(folds != fold), idf * term_masks[fold], n_neighbours
        )
        votes[folds == fold] = scorer.vote_on(examples.filter(folds == fold))[0]
    return fit_platt_scaling(votes, examples["label"].to_numpy())


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Return ``doc_id``, the toxicity probability ``score``, ``n_neighbours`` and the nearest examples as ``evidence``.

    ``labels`` holds ``doc_id, toxic``. Document frequencies are computed over all documents, and a score depends only
    on the text. Ties between equally similar examples are broken by id.

    A text with no selected terms, including a null or empty one, has no neighbours and gets the baseline probability
    for such examples, which is 0.5 if there are no labels. Texts are never truncated. Every input row produces one
    output row, even if it is a duplicate or has a null id. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    with workspace() as keep:
        selected, class_counts = stage_with_metrics(
            _select_examples(docs, labels, settings.max_examples),
            **_training_count_aggs(),
        )
        vocabulary, term_masks = _select_terms(selected, class_counts, settings)
        vectors = keep(_count_terms(docs, vocabulary))
        idf = _compute_idf(vectors, len(vocabulary))
        labelled = SizedLookup(selected.drop("terms"), ["doc_id", "text_hash"]).join(
            vectors
        )
        first = F.min(F.struct("label", "fold", "terms", "counts", "n_words")).alias(
            "first"
        )
        examples = (
            labelled.groupBy("doc_id")
            .agg(first)
            .select("doc_id", "first.*")
            .toArrow()
            .sort_by("doc_id")
        )
    *slopes, intercept = _calibrate_votes(
        examples, idf, term_masks, settings.n_neighbours
    )
    model = KnnScorer(examples, idf * term_masks[_N_FOLDS], settings.n_neighbours)
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(_SCORE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, neighbours = model.vote_on(batch)
            columns = {
                "doc_id": batch["doc_id"],
                "score": sigmoid(votes @ slopes + intercept),
                "n_neighbours": [len(nearest) for nearest in neighbours],
                "evidence": [nearest[: settings.n_evidence] for nearest in neighbours],
            }
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return vectors.drop("text_hash").mapInArrow(score_batches, schema)
