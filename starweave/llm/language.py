"""Language identification with a nearest-centroid classifier.

Each text is encoded as a unit vector of TF-IDF weights over its hashed UTF-8 byte n-grams. Each
language has several centroids, fitted by spherical k-means, so it can cover dissimilar registers.
The centroid with the highest cosine similarity determines the language. A text whose similarity is
far below what is typical for its length is rejected as belonging to none of the trained languages.

A model is a table with one row per language and supports any number of languages. It is sent to
the executors in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.batches import (
    ddl_to_arrow_schema,
    rows_to_columns,
    map_text_batches,
    slice_text_batches,
)
from starweave.llm.tables import store, text_or_empty
from starweave.plans.concurrency import write_tables
from starweave.plans.ranking import number_rows
from starweave.plans.skew import lookup
from starweave.sources.tables import create_small_dataframe
from starweave.sources.versions import VersionedFolder

UNDETERMINED = "und"
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
# A block with this many centroids takes 64 MB.
CENTROIDS_PER_BLOCK = 256

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Knuth's multiplier for hashing 32-bit keys.
_GOLDEN_RATIO_MULTIPLIER = np.uint32(2654435761)
_KMEANS_ITERATIONS = 10
_MIN_TEXTS_PER_CENTROID = 20
_NUM_LENGTH_BUCKETS = 8

_PREDICTION_SCHEMA = "lang STRING, score DOUBLE, rejected BOOLEAN"
_PROFILE_SCHEMA = "lang STRING, mean BINARY, centroids BINARY, lengths ARRAY<DOUBLE>, cosines ARRAY<DOUBLE>"

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier, split into ``blocks`` blocks in language name order.

    ``profiles`` holds each language's normalized ``mean`` and ``centroids``, plus the median
    ``lengths`` (in distinct n-grams) and ``cosines`` of its training texts per length bucket.
    """

    idf: np.ndarray
    profiles: DataFrame
    blocks: int

    def identify(
        self, docs: DataFrame, text_col: str = "text", min_similarity_ratio: float = 0.4
    ) -> DataFrame:
        """Return each input as a ``row`` struct with a ``guess`` of ``lang, score, rejected``.

        The score is the cosine similarity to the nearest centroid. A text is rejected if its score
        is below ``min_similarity_ratio`` times the expected score. Null texts and texts without
        letters are labelled ``und`` and rejected. An empty model also labels all other texts
        ``und``, but does not reject them. Texts are never truncated, and ties go to the first
        language in sort order. Predictions depend only on the text, so duplicate rows get the same
        result. Intermediate results are materialized between blocks.
        """
        predictions = docs.select(F.struct("*").alias("row"))
        for block_id in range(max(self.blocks, 1)):
            prediction = self._block(block_id).identify(
                f"row.{text_col}", min_similarity_ratio
            )
            if block_id:
                predictions = store(predictions)
                previous_best = F.col("guess")
                prediction = F.when(
                    prediction["score"] > previous_best["score"], prediction
                ).otherwise(previous_best)
            predictions = predictions.withColumn("guess", prediction)
        return predictions

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as the next version under ``path``, for use on unlabelled corpora."""
        metadata = {"idf": self.idf.tobytes(), "blocks": self.blocks}
        features = create_small_dataframe(spark, [metadata], "idf BINARY, blocks INT")
        with VersionedFolder(spark, path).publish() as folder:
            write_tables(folder, languages=self.profiles, features=features)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        folder = VersionedFolder(spark, path).current()
        idf, num_blocks = spark.read.parquet(f"{folder}/features").first()
        profiles = spark.read.parquet(f"{folder}/languages")
        return cls(np.frombuffer(idf, np.float32), profiles, num_blocks)

    def _block(self, block_id: int) -> _CentroidBlock:
        """Load a block, dropping centroids closer to another language's mean as label noise."""
        profiles = self._profiles(block_id, "centroids", "lengths", "cosines")
        labels = [
            row["lang"] for row in profiles for _ in _unpack_vectors([row["centroids"]])
        ]
        centroid_langs = np.array(labels, "O")
        centroids = _unpack_vectors([row["centroids"] for row in profiles])
        best_cosines = np.full(len(centroid_langs), -1.0)
        nearest_langs = centroid_langs
        for other_block_id in range(self.blocks):
            other_profiles = self._profiles(other_block_id, "mean")
            cosines = (
                centroids @ _unpack_vectors([row["mean"] for row in other_profiles]).T
            )
            candidate_langs = np.array([row["lang"] for row in other_profiles], "O")[
                cosines.argmax(axis=1)
            ]
            nearest_langs = np.where(
                cosines.max(axis=1) > best_cosines, candidate_langs, nearest_langs
            )
            best_cosines = np.maximum(best_cosines, cosines.max(axis=1))
        matches_label = nearest_langs == centroid_langs
        keep_mask = matches_label | ~np.isin(
            centroid_langs, centroid_langs[matches_label]
        )
        baselines = {row["lang"]: (row["lengths"], row["cosines"]) for row in profiles}
        return _CentroidBlock(
            self.idf,
            centroids[keep_mask].T.copy(),
            centroid_langs[keep_mask].tolist(),
            baselines,
        )

    def _profiles(self, block_id: int, *columns: str) -> list[dict]:
        block_df = self.profiles.filter(F.col("block") == block_id).select(
            "lang", *columns
        )
        return block_df.toArrow().sort_by("lang").to_pylist()


@dataclass(frozen=True)
class _CentroidBlock:
    """One model block: a matrix with one unit centroid per column, and each column's language."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual: dict[str, tuple[list[float], list[float]]]

    def identify(self, text_col: str, min_similarity_ratio: float) -> Column:
        prediction_type = pa.struct(ddl_to_arrow_schema(_PREDICTION_SCHEMA))

        def identify(texts: pa.Array) -> pa.Array:
            batches = slice_text_batches([pa.record_batch([texts], ["text"])])
            ngram_counts = (
                counts for batch in batches for counts in _count_ngrams(batch["text"])
            )
            return pa.array(
                [self._judge(counts, min_similarity_ratio) for counts in ngram_counts],
                prediction_type,
            )

        return F.arrow_udf(identify, _PREDICTION_SCHEMA)(
            F.make_valid_utf8(text_or_empty(text_col))
        )

    def _judge(
        self, ngram_counts: SparseVector, min_similarity_ratio: float
    ) -> tuple[str, float, bool]:
        features, weights = _normalized_tfidf(ngram_counts, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, not len(features)
        # Round so that ties do not depend on a centroid's column position.
        cosines = (weights.astype(float) @ self.centroids.take(features, axis=0)).round(
            9
        )
        language = self.languages[cosines.argmax()]
        cosine = min(float(cosines.max()), 1.0)
        lengths, median_cosines = self.usual[language]
        # For very short texts, cosine similarity grows with the square root of the length.
        expected = np.interp(
            len(features) ** 0.5, np.sqrt([0, *lengths]), [0, *median_cosines]
        )
        return language, cosine, bool(cosine < min_similarity_ratio * expected)


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    centroids_per_language: int = 4,
    texts_per_language: int = 1000,
    centroids_per_block: int = CENTROIDS_PER_BLOCK,
) -> LanguageModel:
    """Fit a model on rows with non-null text and language. If there are none, the model is empty.

    Document frequencies are computed over all such rows. Each language's centroids are fitted on
    at most ``texts_per_language`` distinct texts, sampled by hash, so duplicates carry no extra
    weight and the model does not depend on row order. Every label is treated as a language,
    however rare. ``centroids_per_block`` does not affect predictions.
    """
    labelled_docs = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        F.make_valid_utf8(text_col).alias("text"),
    ).dropna()
    idf = _compute_idf(labelled_docs)
    profile_schema = ddl_to_arrow_schema(_PROFILE_SCHEMA)

    def vectorize(batch: pa.RecordBatch) -> tuple:
        vectors = [
            _normalized_tfidf(counts, idf) for counts in _count_ngrams(batch["text"])
        ]
        return batch["lang"], batch["draw"], *rows_to_columns(vectors, 2)

    def fit_profile(sample: pa.Table) -> pa.Table:
        capped_sample = sample.sort_by("draw")[:texts_per_language]
        return pa.Table.from_pylist(
            [_fit_language_profile(capped_sample, centroids_per_language)],
            profile_schema,
        )

    vectors = map_text_batches(
        _sample(labelled_docs, texts_per_language),
        vectorize,
        "lang STRING, draw BIGINT, features ARRAY<INT>, weights ARRAY<FLOAT>",
    )
    profiles = (
        vectors.filter(F.size("features") > 0)
        .groupBy("lang")
        .applyInArrow(fit_profile, _PROFILE_SCHEMA)
    )
    profiles = store(profiles)
    langs_per_block = max(centroids_per_block // centroids_per_language, 1)
    numbered_langs = number_rows(profiles.select("lang"), ["lang"])
    lang_blocks = store(
        numbered_langs.select(
            "lang", F.expr(f"position DIV {langs_per_block}").alias("block")
        )
    )
    return LanguageModel(
        idf,
        profiles.join(lang_blocks, "lang"),
        -(-lang_blocks.count() // langs_per_block),
    )


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_similarity_ratio: float = 0.4,
) -> DataFrame:
    """Return the rows whose text the model does not reject, with their columns unchanged."""
    return (
        model.identify(docs, text_col, min_similarity_ratio)
        .filter("NOT guess.rejected")
        .select("row.*")
    )


def _count_ngrams(texts: pa.Array) -> Iterator[SparseVector]:
    """Yield the hashed 2- to 4-byte n-grams of each text's lowercased words, with their counts."""
    letter_flags = pc.match_substring_regex(texts, r"\pL").to_pylist()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " "
    )
    for text, has_letter in zip(
        normalized.cast(pa.large_binary()).to_pylist(), letter_flags
    ):
        if not has_letter:
            yield np.empty(0, np.int32), np.empty(0, np.float32)
            continue
        padded = b" " + b" ".join(text.translate(_LETTERS_ONLY).split()) + b" "
        data = np.frombuffer(padded, np.uint8).astype(np.uint32)
        ngrams = [data]
        for size in (2, 3, 4):
            ngrams.append(ngrams[-1][:-1] << 8 | data[size - 1 :])
        hashes = (
            np.concatenate(ngrams[1:]) * _GOLDEN_RATIO_MULTIPLIER >> 32 - FEATURE_BITS
        )
        hashes.sort()
        run_offsets = np.flatnonzero(
            np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
        )
        yield hashes[run_offsets[:-1]].view(np.int32), (
            run_offsets[1:] - run_offsets[:-1]
        ).astype(np.float32)


def _normalized_tfidf(ngram_counts: SparseVector, idf: np.ndarray) -> SparseVector:
    features, counts = ngram_counts
    weights = (1 + np.log(counts)) * idf.take(features)
    return features, weights / np.sqrt(weights @ weights)


def _compute_idf(labelled_docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature. Each task pre-aggregates to one count per feature."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in slice_text_batches(batches):
            batch_features = np.concatenate(
                [features for features, _ in _count_ngrams(batch["text"])]
            )
            doc_freqs += np.append(
                np.bincount(batch_features, minlength=NUM_FEATURES), batch.num_rows
            )
        nonzero_idx = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            [nonzero_idx, doc_freqs[nonzero_idx]], ["feature", "documents"]
        )

    partial_counts = labelled_docs.select("text").mapInArrow(
        count_doc_freqs, "feature BIGINT, documents BIGINT"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample(labelled_docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` distinct texts per language, keeping the lowest hashes."""
    hashed_docs = labelled_docs.withColumn("draw", F.xxhash64("text"))
    fractions = store(
        hashed_docs.groupBy("lang").agg(
            (sample_size / F.count_distinct("draw")).alias("share")
        )
    )
    is_sampled = F.col("draw") / 2.0**64 + 0.5 <= F.col("share")
    return (
        lookup(hashed_docs, fractions, "lang")
        .filter(is_sampled)
        .drop("share")
        .distinct()
    )


def _fit_language_profile(sample: pa.Table, num_clusters: int) -> dict:
    """Run spherical k-means on one language's sample and compute median cosines by text length."""
    vectors = [
        (features.values.to_numpy(), weights.values.to_numpy())
        for features, weights in zip(sample["features"], sample["weights"])
    ]
    num_clusters = max(1, min(num_clusters, len(vectors) // _MIN_TEXTS_PER_CENTROID))
    nearest_clusters = np.arange(len(vectors)) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.unique(nearest_clusters, return_inverse=True)[1]
        cluster_sums = np.zeros((NUM_FEATURES, assignments.max() + 1), np.float32)
        for (features, weights), cluster in zip(vectors, assignments):
            cluster_sums[features, cluster] += weights
        norms = np.linalg.norm(cluster_sums, axis=0)
        dot_products = np.array(
            [weights @ cluster_sums[features] for features, weights in vectors]
        )
        nearest_clusters = (dot_products / norms).argmax(axis=1)

    # Leave-one-out: exclude each text from its own centroid so that it scores like an unseen text.
    assigned_dots = dot_products[np.arange(len(vectors)), assignments]
    cosines = (assigned_dots - 1) / np.sqrt(
        np.maximum(norms[assignments] ** 2 - 2 * assigned_dots + 1, 1)
    )
    lengths = np.array([len(features) for features, _ in vectors])
    buckets = np.array_split(
        np.argsort(lengths, kind="stable"), min(_NUM_LENGTH_BUCKETS, len(vectors))
    )
    mean = cluster_sums.sum(axis=1)
    return {
        "lang": sample["lang"][0].as_py(),
        "mean": (mean / np.linalg.norm(mean)).tobytes(),
        "centroids": (cluster_sums / norms).T.tobytes(),
        "lengths": [float(np.median(lengths[bucket])) for bucket in buckets],
        "cosines": [float(np.median(cosines[bucket])) for bucket in buckets],
    }


def _unpack_vectors(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float32).reshape(-1, NUM_FEATURES)
