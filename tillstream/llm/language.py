"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector of hashed character n-grams. The examples for
each language are clustered with spherical k-means, so different scripts, registers and topics get
their own centroids. A text is assigned the language of the centroid with the highest cosine
similarity.

Short texts are further from every centroid than long ones, so the rejection threshold is calibrated
on the scores of that language's training examples of similar length.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    row_number,
    xxhash64,
)

from tillstream.functions.names import named
from tillstream.llm.batches import (
    character_table,
    code_points,
    flatten_bytes,
    map_texts,
    sizes_to_offsets,
    run_starts,
    struct_array,
)
from tillstream.llm.columns import with_struct_fields
from tillstream.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
# Together with the centroid count, these limits bound the model size. Each centroid takes 128 KiB.
MAX_LANGUAGES = 500
_FEATURE_BITS = 15
_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_CHAR_CLASSES = (
    pc.utf8_is_alpha,
    lambda characters: pc.match_substring_regex(characters, r"\p{M}"),
)
_LETTER_CLASS = 1
_CLUSTERING_STEPS = 10


class _Vectors(NamedTuple):
    """A batch of sparse vectors in compressed sparse row (CSR) format."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def weighted(self, idf: np.ndarray) -> "_Vectors":
        """Convert counts to L2-normalized TF-IDF weights with sublinear TF scaling."""
        weights = (1 + np.log(self.values, dtype=np.float32)) * idf.take(self.features)
        sizes = np.diff(self.offsets)
        norms = np.sqrt(
            np.add.reduceat(weights * weights, self.offsets[:-1][sizes > 0])
        )
        return self._replace(values=weights / np.repeat(norms, sizes[sizes > 0]))

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with each column of ``centroids``."""
        products = np.empty((len(self.offsets) - 1, centroids.shape[1]), np.float32)
        for row, (start, stop) in enumerate(pairwise(self.offsets.tolist())):
            products[row] = self.values[start:stop] @ centroids.take(
                self.features[start:stop], 0
            )
        return products

    def centroids(self, labels: np.ndarray) -> np.ndarray:
        """Return the L2-normalized centroid of each non-empty cluster, one per column."""
        cluster_ids, labels = np.unique(labels, return_inverse=True)
        flat_indices = self.features * len(cluster_ids) + np.repeat(
            labels, np.diff(self.offsets)
        )
        sums = np.bincount(
            flat_indices, self.values, _FEATURES * len(cluster_ids)
        ).reshape(_FEATURES, -1)
        return (sums / np.linalg.norm(sums, axis=0)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    ``centroids`` has one centroid per column, and ``owns`` maps each to its language index.
    ``usual`` holds a calibration curve per language, mapping the square root of a text's distinct
    n-gram count to the median cosine similarity of training examples of that length.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owns: np.ndarray
    usual: list[tuple[list[float], list[float]]]


def fit_language_model(
    examples: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    centroids_per_language: int = 4,
    examples_per_language: int = 1_000,
) -> LanguageModel:
    """Fit a model on up to ``examples_per_language`` distinct full texts per language.

    Sampling is based on a hash of the text, so it is deterministic and duplicates count once. Rows
    with no label or no letters are ignored. If no rows remain, the model has no languages.
    """
    char_table = character_table(*_CHAR_CLASSES)

    def vectorize(texts: pa.Array) -> pa.Array:
        features, counts, offsets = _count_ngrams(texts, char_table)[0]
        offsets = offsets.astype(np.int32)
        return struct_array(
            features=pa.ListArray.from_arrays(offsets, features.astype(np.int32)),
            counts=pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        )

    def fit_centroids(table: pa.Table) -> pa.Table:
        return _cluster_language(table.sort_by("draw"), idf, centroids_per_language)

    labelled = examples.select(named(label_col).cast("string"), named(text_col))
    with scratch_scope():
        sample = _sample_per_language(
            labelled.toDF("lang", "text").dropna(), examples_per_language
        )
        ngrams = map_texts(
            col("text"), vectorize, "features array<int>, counts array<int>"
        )
        sample = materialize(with_struct_fields(sample, ngrams).drop("text"))
        ngram_counts = (
            sample.select(explode("features").alias("gram"))
            .groupBy("gram")
            .count()
            .toArrow()
        )
        doc_freqs = np.bincount(
            ngram_counts["gram"].to_numpy(), ngram_counts["count"].to_numpy(), _FEATURES
        )
        idf = (1 + np.log((1 + sample.count()) / (1 + doc_freqs))).astype(np.float32)
        schema = "lang string, centroids binary, lengths array<double>, cosines array<double>"
        fitted = sorted(
            sample.groupBy("lang").applyInArrow(fit_centroids, schema).collect()
        )

    blocks = [
        np.frombuffer(row.centroids, np.float32).reshape(_FEATURES, -1)
        for row in fitted
    ]
    return LanguageModel(
        languages=[row.lang for row in fitted],
        idf=idf,
        centroids=np.hstack([np.empty((_FEATURES, 0), np.float32), *blocks]),
        owns=np.repeat(np.arange(len(blocks)), [block.shape[1] for block in blocks]),
        usual=[(row.lengths, row.cosines) for row in fitted],
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score_ratio: float = 0.5,
) -> DataFrame:
    """Classify each full text, adding ``lang_pred``, its cosine ``score`` and a ``rejected`` flag.

    A text is rejected if its score is below ``min_score_ratio`` times the expected score for its
    language and length. Ties are broken by language name. Null texts and texts with no letters are
    labelled ``und``, score 0 and are rejected. A model with no languages also labels all other
    texts ``und``, but does not reject them. No rows are dropped, and existing columns with the same
    names are overwritten. Requires no shuffle.
    """
    char_table = character_table(*_CHAR_CLASSES)
    labels = pa.array([*model.languages, UNDETERMINED])

    def classify(texts: pa.Array) -> pa.Array:
        counts, has_letter = _count_ngrams(texts, char_table)
        lang_ids = np.full(len(texts), len(model.languages))
        score = np.zeros(len(texts))
        rejected = ~has_letter
        if model.languages:
            cosines = counts.weighted(model.idf).cosines(model.centroids)[has_letter]
            lang_ids[has_letter] = model.owns[cosines.argmax(axis=1)]
            score[has_letter] = cosines.max(axis=1).clip(0, 1)
        lengths = np.sqrt(np.diff(counts.offsets))
        for lang_id, curve in enumerate(model.usual):
            mask = lang_ids == lang_id
            rejected[mask] = score[mask] < min_score_ratio * np.interp(
                lengths[mask], *curve
            )
        return struct_array(
            lang_pred=labels.take(lang_ids), score=score, rejected=rejected
        )

    schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(docs, map_texts(named(text_col), classify, schema))


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes for each language.

    Rows are prefiltered so that little more than the final sample is shuffled.
    """
    eligible = labelled.filter(col("text").rlike(r"\p{L}"))
    eligible = eligible.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    fraction = (1.25 * sample_size / approx_count_distinct("draw")).alias("share")
    fractions = materialize(eligible.groupBy("lang").agg(fraction))
    if fractions.count() > MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} distinct labels")
    candidates = (
        eligible.join(broadcast(fractions), "lang").filter("draw <= share").distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("rank", rank).filter(col("rank") <= sample_size)


def _count_ngrams(
    texts: pa.Array, char_table: np.ndarray
) -> tuple[_Vectors, np.ndarray]:
    """Return each text's n-gram counts and whether it contains a letter.

    Text is lowercased, and each run of non-word characters between or around words is collapsed
    into a single separator.
    """
    texts = pc.utf8_lower(texts.cast(pa.string()))
    texts = pc.binary_join_element_wise("", texts, "", " ")
    chars = code_points(flatten_bytes(texts)[0])
    starts = sizes_to_offsets(pc.utf8_length(texts).to_numpy())[:-1]
    char_classes = char_table.take(chars)
    in_word = char_classes > 0
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    keep_mask[starts] = True
    chars = (chars * in_word)[keep_mask] + 1

    # Sort composite (text index, feature) keys to count n-grams for the whole batch at once.
    key_type = np.promote_types(
        np.uint32, np.min_scalar_type(len(texts) << _FEATURE_BITS)
    )
    base_keys = np.arange(len(texts) + 1, dtype=key_type) << _FEATURE_BITS
    key_prefixes = np.repeat(
        base_keys[:-1], np.add.reduceat(keep_mask, starts, dtype=np.int32)
    )
    keys = []
    hashes = np.zeros(len(chars) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ chars[offset:]) * np.uint32(
            0x9E3779B1
        )
        in_same_text = key_prefixes[offset:] == key_prefixes[: len(hashes)]
        keys.append(
            (key_prefixes[offset:] | hashes >> 32 - _FEATURE_BITS)[in_same_text]
        )
    keys = np.concatenate(keys)
    keys.sort()
    key_starts = run_starts(keys)
    unique_keys = keys[key_starts]
    counts = np.diff(key_starts, append=len(keys))
    features = (unique_keys & _FEATURES - 1).astype(np.intp)
    vectors = _Vectors(features, counts, np.searchsorted(unique_keys, base_keys))
    return vectors, np.logical_or.reduceat(char_classes == _LETTER_CLASS, starts)


def _cluster_language(table: pa.Table, idf: np.ndarray, num_clusters: int) -> pa.Table:
    """Fit one language's centroids and calibration curve. Examples must be in random order."""
    features, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("features", "counts")
    )
    sizes = pc.list_value_length(table["features"]).to_numpy()
    vectors = _Vectors(features, counts, sizes_to_offsets(sizes)).weighted(idf)

    labels = np.arange(len(table)) % num_clusters
    for _ in range(_CLUSTERING_STEPS):
        centroids = vectors.centroids(labels)
        cosines = vectors.cosines(centroids)
        # Drop small clusters and reassign their members. They most likely consist of mislabelled
        # texts and would capture all texts in their true language.
        cluster_sizes = np.bincount(cosines.argmax(axis=1), minlength=cosines.shape[1])
        is_large = 2 * num_clusters * cluster_sizes >= len(table)
        centroids = centroids[:, is_large]
        cosines = cosines[:, is_large]
        labels, prev_labels = cosines.argmax(axis=1), labels
        if (labels == prev_labels).all():
            break

    scores = cosines.max(axis=1)
    length_bins = np.log2(sizes).astype(int)
    bin_masks = [length_bins == length_bin for length_bin in np.unique(length_bins)]
    return pa.table(
        {
            "lang": table["lang"][:1],
            "centroids": [centroids.tobytes()],
            "lengths": [
                [0.0, *(float(np.median(sizes[mask])) ** 0.5 for mask in bin_masks)]
            ],
            "cosines": [[0.0, *(float(np.median(scores[mask])) for mask in bin_masks)]],
        }
    )
