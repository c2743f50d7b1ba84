"""Language identification using a nearest-centroid classifier with several TF-IDF centroids per language.

Each text is represented as a unit vector of hashed character n-grams. Each language is clustered into a few centroids
to cover short and long texts as well as different registers or scripts. A text is rejected if it is much further from
its nearest centroid than that language's training texts of the same length are.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.llm.batches import (
    ColumnBatch,
    map_batches,
    map_groups,
    iter_text_chunks,
    make_text_udf,
)
from filinglake.llm.ragged import lengths_to_offsets, run_start_mask
from filinglake.scaling.joins import broadcast_if_small
from filinglake.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17
NUM_FEATURES = 1 << FEATURE_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Counting n-grams uses about 100 bytes of memory per character, so texts are processed in small chunks.
CHUNK_BYTES = 1 << 18

# Floor on an n-gram's document frequency, as a fraction of documents, so a rare word cannot dominate a text's vector.
MIN_DOCUMENT_FREQUENCY = 0.02
MIN_TEXTS_PER_CENTROID = 20
KMEANS_ITERATIONS = 6
LANGUAGES_PER_BLOCK = 8
# Texts below this cosine similarity are rejected even if the language had too few samples to estimate a typical score.
MIN_COSINE = 0.02

SparseTextVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. The model learns every label, with up to ``centroids`` centroids each.

    Each language's training sample is capped at approximately ``sample_documents`` documents and ``sample_bytes`` bytes.
    """

    centroids: int = 4
    sample_documents: int = 2000
    sample_bytes: int = 8 << 20


@dataclass(frozen=True)
class CentroidBlock:
    """Centroids stored as columns of ``weights``. Feature ``f`` maps to row ``rows[f]``; unused features share a zero row."""

    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, language_centroids: list[SparseTextVector]) -> Self:
        """Build a block from each language's feature indices and centroid weights."""
        used_features = np.unique(
            np.concatenate([features for features, _ in language_centroids])
        )
        rows = np.full(NUM_FEATURES, len(used_features), np.int32)
        rows[used_features] = np.arange(len(used_features))
        column_offsets = lengths_to_offsets(
            [centroids.shape[1] for _, centroids in language_centroids]
        )
        weights = np.zeros((len(used_features) + 1, column_offsets[-1]), np.float32)
        for (features, centroids), (start, stop) in zip(
            language_centroids, pairwise(column_offsets)
        ):
            weights[rows[features], start:stop] = centroids
        return cls(rows, weights)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier. Centroid ``i``, indexed across all ``blocks``, belongs to ``languages[i]``.

    ``typical`` maps each language to a list of letter counts and the median cosine similarity of its texts at each count.
    """

    idf: np.ndarray
    blocks: list[CentroidBlock]
    languages: list[str]
    typical: dict[str, tuple[list[float], list[float]]]

    def predict(self, texts: list[bytes], min_score_ratio: float) -> ColumnBatch:
        """Return the fields described in :func:`identify_languages` for a chunk of texts."""
        predictions = []
        for letter_count, (features, weights) in zip(
            *_compute_tfidf_vectors(texts, self.idf)
        ):
            if not letter_count or not self.languages:
                predictions.append((UNDETERMINED_LANGUAGE, 0.0, not letter_count))
                continue
            cosines = np.concatenate(
                [
                    _cosine_similarities(
                        (block.rows.take(features), weights), block.weights
                    )
                    for block in self.blocks
                ]
            )
            language = self.languages[cosines.argmax()]
            score = min(float(cosines.max()), 1.0)
            threshold = max(
                min_score_ratio * np.interp(letter_count, *self.typical[language]),
                MIN_COSINE,
            )
            predictions.append((language, score, score < threshold))
        return dict(zip(("lang", "score", "rejected"), zip(*predictions)))


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Document frequencies are computed over all remaining rows. Centroids are fitted on a deduplicated sample of each
    language, selected by text hash. The model stores only observed features: at most 0.5 MB per centroid, regardless
    of corpus size. An empty input produces a model with no languages.
    """
    labelled_df = labelled_df.select(F.col("lang").cast("string"), "text")
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    uniform_hash = F.xxhash64("text").bitwiseAND((1 << 52) - 1) / (1 << 52)
    sample_fraction = F.least(
        config.sample_documents / F.count("*"),
        config.sample_bytes / F.sum(F.octet_length("text")),
    )
    fractions_df = materialize(
        labelled_df.groupBy("lang").agg(
            F.greatest(sample_fraction, F.min(uniform_hash)).alias("share")
        )
    )
    if fractions_df.isEmpty():
        return LanguageModel(np.ones(NUM_FEATURES, np.float32), [], [], {})

    idf = _inverse_document_frequencies(labelled_df)
    centroids_df = map_groups(
        labelled_df.join(broadcast_if_small(fractions_df), "lang")
        .filter(uniform_hash <= F.col("share"))
        .drop("share")
        .distinct(),
        "lang",
        lambda batches: _fit_language_centroids(
            pa.Table.from_batches(batches), idf, config.centroids
        ),
        "lang string, features binary, centroids binary, letters array<double>, cosines array<double>",
    )
    language_centroids = []
    languages = []
    typical_scores = {}
    for row in sorted(centroids_df.collect()):
        features = np.frombuffer(row.features, np.int32)
        language_centroids.append(
            (
                features,
                np.frombuffer(row.centroids, np.float32).reshape(len(features), -1),
            )
        )
        languages += [row.lang] * language_centroids[-1][1].shape[1]
        typical_scores[row.lang] = row.letters, row.cosines
    block_starts = range(0, len(language_centroids), LANGUAGES_PER_BLOCK)
    blocks = [
        CentroidBlock.of(language_centroids[start : start + LANGUAGES_PER_BLOCK])
        for start in block_starts
    ]
    return LanguageModel(idf, blocks, languages, typical_scores)


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score_ratio: float = 0.5
) -> DataFrame:
    """Add a ``language`` struct column, predicted from each row's full text alone and without a shuffle.

    ``lang`` is the language of the nearest centroid, with ties broken by name, and ``score`` is the cosine similarity
    to it. ``rejected`` is true if the score is below ``MIN_COSINE`` or below ``min_score_ratio`` times the typical
    score. Null texts and texts without letters are labelled ``und`` with score 0 and rejected. A model with no
    languages labels all other texts ``und`` too, but does not reject them. Duplicate rows are preserved, and an empty
    input produces an empty output.
    """
    return documents.withColumn(
        "language", _predict_language(documents, model, min_score_ratio)
    )


def drop_rejected_languages(
    documents: DataFrame, model: LanguageModel, min_score_ratio: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, leaving the rest unchanged."""
    return documents.filter(
        ~_predict_language(documents, model, min_score_ratio)["rejected"]
    )


def _predict_language(
    documents: DataFrame, model: LanguageModel, min_score_ratio: float
) -> Column:
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "lang string, score double, rejected boolean"
    predict_udf = make_text_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts, min_score_ratio),
        schema,
        CHUNK_BYTES,
    )
    return predict_udf(documents["text"])


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to 0."""
    code_points = np.arange(0x110000, dtype="<u4")
    return code_points * np.char.isalpha(code_points.view("<U1"))


def count_ngrams(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's letter count and distinct features, the feature counts, and the offsets delimiting the texts.

    An n-gram is a substring of a lowercased word and may include the space on either side of the word.
    """
    decoded_texts = [text.decode(errors="replace").lower() + " " for text in texts]
    lengths = [len(text) for text in decoded_texts]
    code_points = _build_letter_table().take(
        np.frombuffer("".join([" ", *decoded_texts]).encode("utf-32-le"), "<u4")
    )
    is_letter = code_points != 0
    text_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << np.uint32(FEATURE_BITS), lengths
    )

    sorted_keys = _sorted_ngrams(code_points, is_letter, text_prefixes)
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    distinct_keys = sorted_keys.take(run_starts)
    counts = np.diff(run_starts, append=len(sorted_keys))
    offsets = np.searchsorted(
        distinct_keys,
        np.arange(len(texts) + 1, dtype=np.uint32) << np.uint32(FEATURE_BITS),
    )
    letter_counts = np.array(
        [
            np.count_nonzero(is_letter[start:stop])
            for start, stop in pairwise(lengths_to_offsets(lengths))
        ]
    )
    return letter_counts, distinct_keys & np.uint32(NUM_FEATURES - 1), counts, offsets


def _sorted_ngrams(
    code_points: np.ndarray, is_letter: np.ndarray, text_prefixes: np.ndarray
) -> np.ndarray:
    """Return one key per n-gram in ascending order, with the text index in the high bits and the feature in the low bits.

    Filtering for n-grams that lie within a word is slower than sorting, so the other keys are zeroed instead. They
    sort to the front and are sliced off.
    """
    keys = np.zeros((MAX_NGRAM_LENGTH, len(text_prefixes)), np.uint32)

    def write_keys(ngram_length: int, hashes: np.ndarray, is_valid: np.ndarray) -> int:
        row_keys = keys[ngram_length - 1, : len(hashes)]
        np.right_shift(hashes, np.uint32(32 - FEATURE_BITS), out=row_keys)
        row_keys |= text_prefixes[len(text_prefixes) - len(hashes) :]
        row_keys *= is_valid
        return np.count_nonzero(is_valid)

    hashes = code_points * HASH_MULTIPLIER
    num_valid = write_keys(1, hashes[1:], is_letter[1:])
    within_word = is_letter[:-1] | is_letter[1:]
    for ngram_length in range(2, MAX_NGRAM_LENGTH + 1):
        hashes ^= hashes >> np.uint32(15)
        hashes = hashes[:-1]
        hashes += code_points[ngram_length - 1 :] + np.uint32(ngram_length)
        hashes *= HASH_MULTIPLIER
        num_valid += write_keys(ngram_length, hashes, within_word)
        within_word = within_word[:-1] & is_letter[ngram_length - 1 : -1]

    sorted_keys = keys.ravel()
    sorted_keys.sort()
    return sorted_keys[len(sorted_keys) - num_valid :]


def _compute_tfidf_vectors(
    texts: list[bytes], idf: np.ndarray
) -> tuple[np.ndarray, list[SparseTextVector]]:
    """Return each text's letter count and L2-normalized sparse TF-IDF vector."""
    letter_counts, features, counts, offsets = count_ngrams(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    spans = [slice(start, stop) for start, stop in pairwise(offsets)]
    return letter_counts, [
        (features[span], weights[span] / np.sqrt(np.square(weights[span]).sum()))
        for span in spans
    ]


def _cosine_similarities(vector: SparseTextVector, centroids: np.ndarray) -> np.ndarray:
    features, weights = vector
    return weights @ centroids.take(features, axis=0)


def _inverse_document_frequencies(documents: DataFrame) -> np.ndarray:
    partial_counts_df = map_batches(
        documents.select("text"),
        _count_document_frequencies,
        "feature int, documents long",
    )
    total_counts = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_counts = np.zeros(NUM_FEATURES + 1, np.float32)
    doc_counts[total_counts["feature"].to_numpy()] = total_counts[
        "documents"
    ].to_numpy()
    return 1 + np.log(
        doc_counts[-1]
        / np.maximum(doc_counts[:-1], max(MIN_DOCUMENT_FREQUENCY * doc_counts[-1], 1))
    )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    """Count the documents containing each feature. The extra index ``NUM_FEATURES`` holds the total document count."""
    doc_counts = np.zeros(NUM_FEATURES + 1, np.int64)
    for batch in batches:
        doc_counts[-1] += len(batch)
        for _, texts in iter_text_chunks(batch["text"], CHUNK_BYTES):
            np.add.at(doc_counts, count_ngrams(texts)[1], 1)
    yield {
        "feature": np.flatnonzero(doc_counts),
        "documents": doc_counts[doc_counts > 0],
    }


def _fit_language_centroids(
    sample: pa.Table, idf: np.ndarray, max_centroids: int
) -> ColumnBatch:
    """Run spherical k-means on one language's sample, initializing the clusters from text length quantiles."""
    vectorized_chunks = [
        _compute_tfidf_vectors(texts, idf)
        for _, texts in iter_text_chunks(
            sample["text"].combine_chunks().sort(), CHUNK_BYTES
        )
    ]
    letter_counts = np.concatenate(
        [chunk_letter_counts for chunk_letter_counts, _ in vectorized_chunks]
    )
    vectors = [
        vector for _, chunk_vectors in vectorized_chunks for vector in chunk_vectors
    ]
    num_clusters = max(1, min(max_centroids, len(vectors) // MIN_TEXTS_PER_CENTROID))
    cluster_ids = (
        np.argsort(np.argsort(letter_counts, kind="stable"))
        * num_clusters
        // len(vectors)
    )
    for _ in range(KMEANS_ITERATIONS):
        cluster_sums = _sum_vectors_by_cluster(vectors, cluster_ids)
        centroids = cluster_sums / np.linalg.norm(cluster_sums, axis=0)
        cluster_ids = np.unique(
            [_cosine_similarities(vector, centroids).argmax() for vector in vectors],
            return_inverse=True,
        )[1]

    cluster_sums = _sum_vectors_by_cluster(vectors, cluster_ids)
    norms = np.linalg.norm(cluster_sums, axis=0)
    cosines = np.array(
        [
            _leave_one_out_cosine(vector, cluster_id, cluster_sums, norms)
            for vector, cluster_id in zip(vectors, cluster_ids)
        ]
    )
    length_buckets = np.log2(letter_counts).astype(int)
    bucket_masks = [length_buckets == bucket for bucket in np.unique(length_buckets)]
    used_features = np.flatnonzero(cluster_sums.any(axis=1))
    return {
        "lang": sample["lang"][:1].to_pylist(),
        "features": [used_features.astype(np.int32).tobytes()],
        "centroids": [(cluster_sums[used_features] / norms).tobytes()],
        "letters": [
            [0.0, *(float(np.median(letter_counts[mask])) for mask in bucket_masks)]
        ],
        "cosines": [[0.0, *(float(np.median(cosines[mask])) for mask in bucket_masks)]],
    }


def _sum_vectors_by_cluster(
    vectors: list[SparseTextVector], cluster_ids: np.ndarray
) -> np.ndarray:
    cluster_sums = np.zeros((NUM_FEATURES, cluster_ids.max() + 1), np.float32)
    for (features, weights), cluster_id in zip(vectors, cluster_ids):
        cluster_sums[features, cluster_id] += weights
    return cluster_sums


def _leave_one_out_cosine(
    vector: SparseTextVector,
    cluster_id: int,
    cluster_sums: np.ndarray,
    norms: np.ndarray,
) -> float:
    """Return a training vector's highest cosine similarity to any centroid, with the vector excluded from its cluster."""
    dot_products = _cosine_similarities(vector, cluster_sums)
    squared_norms = np.square(norms)
    squared_norms[cluster_id] += 1 - 2 * dot_products[cluster_id]
    dot_products[cluster_id] -= 1
    return float((dot_products / np.sqrt(np.maximum(squared_norms, 1))).max())
