"""Toxicity scoring with k-nearest neighbours (k-NN) over exact TF-IDF cosine similarity.

With the full vocabulary, nearest neighbours match on topic rather than tone. Vectors therefore
have one dimension per *cue*, a word or stem associated with toxic labels, plus one pooled
dimension for all other words. This keeps a long text with an isolated cue close to clean examples.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    xxhash64,
)

from candlewright.functions.columns import get_latest_per_key
from candlewright.llm import text_arrays
from candlewright.llm.block_max import BlockMaxIndex
from candlewright.llm.execution import prepare_python_workers, materialize
from candlewright.llm.expressions import sanitize_utf8
from candlewright.llm.text_arrays import Ragged

# Stems are fixed-length byte prefixes, which keeps stemming language-independent.
STEM_LENGTHS_BYTES = (4, 5, 7)
# A cue must pass a likelihood-ratio test at about p = 0.0001 and exceed a minimum odds ratio.
MIN_EVIDENCE, MIN_ODDS_RATIO = 15.0, 8.0
# Down-weights the pooled dimension, whose count is far greater than that of any cue.
POOL_WEIGHT = 0.5

_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id:long,cosine:double,toxic:double>>"
)
_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic": pa.float64()}
)
_MAX_EVIDENCE_EXAMPLES = 3
_MIN_DISTANCE = 0.05


class _TermCounts(NamedTuple):
    """Sparse term indices and counts for each text, with the pooled dimension last."""

    terms: Ragged
    counts: np.ndarray

    def vectors(self, idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return the term indices and L2-normalized TF-IDF weights of each text."""
        weights = np.sqrt(self.counts) * idf[self.terms.values]
        row_indices = self.terms.owners
        weights /= np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
        return zip(self.terms.rows(), Ragged(weights, self.terms.offsets).rows())


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model of labelled examples. Examples with identical vectors share an index entry."""

    cues: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    first_ids: np.ndarray
    examples: np.ndarray
    toxic_examples: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = -np.inf

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score and supporting evidence for each text."""
        predictions, cache = [], {}
        for chunk in text_arrays.iter_text_chunks(texts):
            for terms, weights in _count_terms(chunk, self.cues).vectors(self.idf):
                cache_key = terms.tobytes(), weights.tobytes()
                if cache_key not in cache:
                    cache[cache_key] = self._verdict(terms, weights)
                predictions.append(cache[cache_key])
        fields = {"score": pa.float64(), "evidence": pa.list_(_NEIGHBOUR_TYPE)}
        return pa.array(predictions, pa.struct(fields))

    def _verdict(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[float, list[tuple]]:
        entries, cosines = self.index.nearest(terms, weights, self.neighbours)
        n_total = self.examples[entries]
        n_toxic = self.toxic_examples[entries]
        vote = _knn_vote(cosines, n_total, n_toxic, self.neighbours)
        evidence = zip(
            self.first_ids[entries[:_MAX_EVIDENCE_EXAMPLES]], cosines, n_toxic / n_total
        )
        return _logistic(self.slope * vote + self.intercept), list(evidence)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 15,
    max_examples: int = 20_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Train on the ``documents`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Up to ``max_examples`` documents are sampled by id hash, then near-duplicates are removed.
    Together with ``max_features``, this bounds the model size regardless of corpus size. Inverse
    document frequencies are computed over all documents. Votes are calibrated to probabilities
    with Platt scaling, fitted on leave-one-out votes.

    Null ids and labels are ignored. An id with conflicting labels is treated as toxic. If there
    are no toxic examples, every score is 0.
    """
    prepare_python_workers(documents.sparkSession)
    examples = _sample_training_examples(documents, labels, max_examples)
    cues = _select_features(examples, max_features)
    idf = _compute_idf(documents, cues)

    @arrow_udf("terms array<int>, counts array<int>")
    def count_terms_udf(texts: pa.Array) -> pa.Array:
        terms, counts = _count_terms(texts, cues)
        offsets, *columns = (
            v.astype(np.int32) for v in (terms.offsets, terms.values, counts)
        )
        list_arrays = [pa.ListArray.from_arrays(offsets, values) for values in columns]
        return pa.StructArray.from_arrays(list_arrays, ["terms", "counts"])

    vectorized = examples.select(
        "doc_id", "toxic", count_terms_udf("text").alias("vector")
    )
    table = vectorized.select("doc_id", "toxic", "vector.*").toArrow().sort_by("doc_id")
    return _build_model(table, cues, idf, n_neighbours)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and its ``evidence``.

    The evidence lists the nearest examples as (doc_id, cosine, toxic), with ties broken
    deterministically. A text that is null or has no words has no neighbours and the lowest score.
    Scores depend only on the text. Rows are not shuffled or deduplicated, and empty input gives
    empty output. Existing columns with these names are replaced; all others pass through.
    """
    prediction = _predict_toxicity(documents, model)
    return documents.withColumns(
        {name: prediction[name] for name in ("score", "evidence")}
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose :func:`score` is below ``threshold``, with their columns unchanged."""
    return documents.filter(_predict_toxicity(documents, model)["score"] < threshold)


def _predict_toxicity(documents: DataFrame, model: ToxicityModel) -> Column:
    prepare_python_workers(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_udf(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.judge(texts)

    return predict_udf(_sanitized_text())


def _sanitized_text() -> Column:
    return sanitize_utf8("text").alias("text")


def _tokenize(texts: pa.Array) -> text_arrays.WordSpans:
    """Split texts into lowercase alphanumeric tokens."""

    def is_word_byte(data: np.ndarray) -> np.ndarray:
        return (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)

    cleaned = pc.replace_substring_regex(
        texts.fill_null(""), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return text_arrays.split_words(pc.utf8_lower(cleaned), is_word_byte)


def _extract_terms(words: text_arrays.WordSpans) -> Iterator[np.ndarray]:
    """Yield the word hashes, then the stems for each stem length (0 if a word is too short)."""
    yield words.hashes().values.view(np.int64)
    prefixes = text_arrays.leading_bytes(words.data, words.starts, words.lengths).view(
        np.int64
    )
    for size in STEM_LENGTHS_BYTES:
        yield (prefixes & 256**size - 1) * (words.lengths >= size)


def _count_terms(texts: pa.Array, cues: pa.Array) -> _TermCounts:
    words, n_dims = _tokenize(texts), len(cues) + 1
    is_cue = np.zeros(len(words.starts), bool)
    flat_indices = []
    for terms in _extract_terms(words):
        cue_indices = pc.index_in(terms, value_set=cues)
        positions = pc.indices_nonzero(cue_indices.is_valid()).to_numpy().view(np.int64)
        is_cue[positions] = True
        row_indices = np.searchsorted(words.offsets, positions, side="right") - 1
        flat_indices.append(row_indices * n_dims + cue_indices.drop_null().to_numpy())
    pooled_counts = np.diff(
        words.offsets - np.searchsorted(np.flatnonzero(is_cue), words.offsets)
    )
    flat_indices.append(np.flatnonzero(pooled_counts) * n_dims + len(cues))
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    counts[flat_indices % n_dims == len(cues)] = pooled_counts[pooled_counts > 0]
    offsets = np.searchsorted(flat_indices // n_dims, np.arange(len(texts) + 1))
    return _TermCounts(Ragged(flat_indices % n_dims, offsets), counts)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a bounded sample of (doc_id, toxic, text), with near-duplicates removed per label.

    Otherwise a heavily duplicated text would turn all its words into cues and vote for itself.
    """

    @arrow_udf("long")
    def min_shingle_udf(texts: pa.Array) -> pa.Array:
        shingle_sets = text_arrays.build_shingle_sets(_tokenize(texts).hashes(), 5)
        min_hashes = np.append(shingle_sets.values.view(np.int64), 0)[
            shingle_sets.offsets[:-1]
        ]
        return pa.array(min_hashes, mask=shingle_sets.lengths == 0)

    sample = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("long").alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = documents.select("doc_id", _sanitized_text()).join(
        broadcast(materialize(sample)), "doc_id"
    )
    hashed = get_latest_per_key(texts, ["doc_id"], ["text"]).withColumn(
        "twin", min_shingle_udf("text")
    )
    return materialize(
        get_latest_per_key(hashed, ["twin", "toxic"], ["doc_id"])
    ).dropna(subset="twin")


def _select_features(examples: DataFrame, max_features: int) -> pa.Array:
    """Select the terms most significantly overrepresented in toxic examples, using the G-test."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _tokenize(batch["text"])
            terms = np.stack(list(_extract_terms(words)), axis=1)
            distinct = text_arrays.deduplicate_within_rows(
                Ragged(terms.ravel(), words.offsets * terms.shape[1])
            )
            rows = pa.table(
                {"term": distinct.values, "toxic": batch["toxic"].take(distinct.owners)}
            )
            partial_counts = rows.group_by("term", use_threads=False).aggregate(
                [("toxic", "sum"), ("toxic", "count")]
            )
            yield from partial_counts.to_batches()

    n, n_toxic = examples.agg(F.count("*"), count_if(col("toxic") == 1)).first()
    toxic_present = col("toxic")
    clean_present = col("holders") - col("toxic")
    toxic_absent = n_toxic - toxic_present
    clean_absent = n - n_toxic - clean_present

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    cells = sum_xlogx(toxic_present, clean_present, toxic_absent, clean_absent, lit(n))
    margins = sum_xlogx(
        toxic_present + clean_present,
        toxic_absent + clean_absent,
        lit(n_toxic),
        lit(n - n_toxic),
    )
    selected_terms = (
        examples.select("toxic", "text")
        .mapInArrow(
            count_doc_frequencies, "term long, toxic_sum long, toxic_count long"
        )
        .groupBy("term")
        .agg(F.sum("toxic_sum").alias("toxic"), F.sum("toxic_count").alias("holders"))
        .filter(
            toxic_present * clean_absent > MIN_ODDS_RATIO * clean_present * toxic_absent
        )
        .select("term", (2 * (cells - margins)).alias("evidence"))
        .filter((col("evidence") >= MIN_EVIDENCE) & (col("term") != 0))
        .orderBy(desc("evidence"), "term")
        .limit(max_features)
    )
    return pa.array([row.term for row in selected_terms.collect()], pa.int64())


def _compute_idf(documents: DataFrame, cues: pa.Array) -> np.ndarray:
    """Compute the IDF weight of each cue over all documents, with the pooled dimension last."""
    n_dims = len(cues) + 1

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_dims + 1, np.int64)
        for batch in batches:
            counts[n_dims] += len(batch)
            for chunk in text_arrays.iter_text_chunks(batch["text"]):
                counts += np.bincount(
                    _count_terms(chunk, cues).terms.values, minlength=len(counts)
                )
        yield pa.record_batch({"term": np.arange(len(counts)), "holders": counts})

    partial_counts = documents.select(_sanitized_text()).mapInArrow(
        count_doc_frequencies, "term long, holders long"
    )
    frequencies = np.zeros(n_dims + 1)
    for term, count in partial_counts.groupBy("term").sum("holders").collect():
        frequencies[term] = count
    idf = 1 + np.log((1 + frequencies[n_dims]) / (1 + frequencies[:n_dims]))
    idf[-1] *= POOL_WEIGHT
    return idf


def _build_model(
    table: pa.Table, cues: pa.Array, idf: np.ndarray, n_neighbours: int
) -> ToxicityModel:
    """Build and calibrate a model from a table of (doc_id, toxic, terms, counts) examples."""
    term_counts = _TermCounts(
        Ragged.of(table["terms"]), Ragged.of(table["counts"]).values
    )
    vectors = list(term_counts.vectors(idf))
    rows_by_vector = defaultdict(list)
    for row, (terms, weights) in enumerate(vectors):
        rows_by_vector[
            terms[weights.argmax()], terms.tobytes(), weights.tobytes()
        ].append(row)
    # Sorting by highest-weighted term groups similar entries into a block, tightening its bounds.
    entries = [rows_by_vector[vector] for vector in sorted(rows_by_vector)]
    unique_vectors = [vectors[rows[0]] for rows in entries]
    terms, weights = (
        Ragged.of(pa.array([vector[i] for vector in unique_vectors], pa.list_(dtype)))
        for i, dtype in enumerate([pa.int64(), pa.float64()])
    )
    ids = table["doc_id"].to_numpy()
    labels = table["toxic"].to_numpy()
    model = ToxicityModel(
        cues,
        idf,
        BlockMaxIndex(terms, weights.values, len(idf)),
        first_ids=np.array([ids[rows[0]] for rows in entries], np.int64),
        examples=np.array([len(rows) for rows in entries], np.int64),
        toxic_examples=np.array([labels[rows].sum() for rows in entries], np.int64),
        neighbours=n_neighbours,
    )
    if not labels.any():
        return model
    slope, intercept = _fit_platt_scaling(
        *np.array(list(_leave_one_out_votes(model, unique_vectors))).T
    )
    return replace(model, slope=slope, intercept=intercept)


def _knn_vote(
    cosines: np.ndarray, n_total: np.ndarray, n_toxic: np.ndarray, n_neighbours: int
) -> float:
    """Return the toxic fraction of the nearest examples, weighted by inverse cosine distance."""
    vote_counts = np.diff(np.minimum(np.cumsum(n_total), n_neighbours), prepend=0)
    weights = vote_counts / (1 - cosines + _MIN_DISTANCE)
    total_weight = weights.sum()
    return (
        weights @ (n_toxic / np.maximum(n_total, 1)) / total_weight
        if total_weight
        else 0.0
    )


def _leave_one_out_votes(
    model: ToxicityModel, vectors: list
) -> Iterator[tuple[float, int, int]]:
    """Yield (leave-one-out vote, label, example count) for each label of each index entry."""
    for entry, (terms, weights) in enumerate(vectors):
        neighbours, cosines = model.index.nearest(terms, weights, model.neighbours + 1)
        is_self = neighbours == entry
        n_toxic = model.toxic_examples[entry]
        for label, count in enumerate([model.examples[entry] - n_toxic, n_toxic]):
            if count:
                remaining = model.examples[neighbours] - is_self
                remaining_toxic = model.toxic_examples[neighbours] - label * is_self
                yield _knn_vote(
                    cosines, remaining, remaining_toxic, model.neighbours
                ), label, count


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a sigmoid to Platt's soft targets by Newton's method; return (slope >= 0, intercept)."""
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.stack([votes, np.ones_like(votes)], axis=1)
    coefficients = np.zeros(2)
    ridge = np.diag([1e-3, 0])
    for _ in range(50):
        probabilities = _logistic(inputs @ coefficients)
        gradient = (
            inputs.T @ (counts * (probabilities - targets)) + ridge @ coefficients
        )
        hessian = (
            inputs.T * (counts * probabilities * (1 - probabilities)) @ inputs + ridge
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    if coefficients[0] <= 0:
        return 0.0, float(np.log((n_toxic + 1) / (n_clean + 2)))
    return float(coefficients[0]), float(coefficients[1])


def _logistic(value):
    return (1 + np.tanh(value / 2)) / 2
