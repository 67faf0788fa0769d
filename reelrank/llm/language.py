"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) over hashed byte n-grams. Each family has a
one-vs-rest classifier. Within a family, one-vs-one classifiers vote: each is trained on just two
related languages, so its weights focus on the features that distinguish them. Classifiers are
trained in parallel tasks; prediction needs no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.frames import (
    limit_arrow_batch_size,
    unique_column_name,
    one_per_key,
    store,
)
from reelrank.operators.ordering import top_n_per_group
from reelrank.runtime import broadcast_if_small, fits_broadcast, create_small_df

UNDETERMINED = "und"
# ISO 639-1 codes of related languages that share a script.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "latin slavic": ("bs", "cs", "hr", "pl", "sk", "sl"),
    "cyrillic slavic": ("be", "bg", "mk", "ru", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "tk", "tr", "uz"),
    "devanagari": ("hi", "mr", "ne"),
}
FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS
# Masks for the first one to four bytes of a little-endian word.
NGRAM_MASKS = (0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF)
HASH_MULTIPLIER = 0x9E3779B1
NGRAMS_PER_STEP = 1 << 16
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Lengths in words of the excerpts trained on alongside each full text, to handle short texts too.
EXCERPT_WORDS = (3, 8, 24)
SVM_COST = 4.0
SVM_PASSES = 8
# Maps a margin of 1 to a confidence of 0.98.
MARGIN_SCALE = 4.0

SparseFeatures = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: languages grouped by family, and one row of weights per classifier.

    `between` holds each family's one-vs-rest classifier, and is empty if there is only one family.
    `within` holds each family's one-vs-one classifiers, in `itertools.combinations` order.
    """

    families: Sequence[Sequence[str]]
    between: np.ndarray
    within: Sequence[np.ndarray]

    def identify(self, text: str | None) -> tuple[str, float]:
        """Return the predicted language of `text` and the product of both stages' confidences."""
        if not self.families or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        features = _extract_features(_words(text))
        family, family_score = _predict_one_vs_rest(self.between, features)
        language, language_score = _predict_one_vs_one(
            self.within[family], len(self.families[family]), features
        )
        return self.families[family][language], family_score * language_score

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred` and its confidence `score` (0 to 1), based only on the full `text`.

        Texts that are null or have no letters get `und` with score 0, as do all texts if the model
        is empty. Predictions are deterministic: ties are broken by the larger sum of margins, then
        by language code. Existing columns with the output names are overwritten, and others are
        preserved. Empty input gives an empty result.
        """
        limit_arrow_batch_size(documents.sparkSession)
        broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(self))

        @F.arrow_udf("lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            model = LanguageModel(**broadcast_model.value)
            result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
            return pa.array(
                [model.identify(text.as_py()) for text in texts], result_type
            )

        pred_col = unique_column_name(documents, "found")
        output_cols = {name: F.col(pred_col)[name] for name in ("lang_pred", "score")}
        return (
            documents.withColumn(pred_col, identify("text"))
            .withColumns(output_cols)
            .drop(pred_col)
        )


def fit_language_model(
    labelled: DataFrame,
    texts_per_class: int = 500,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns of `labelled`; other columns are ignored.

    Each binary classifier uses up to roughly `texts_per_class` distinct full texts per class, split
    evenly across the languages in that class. Texts are sampled by hash, so duplicates and row
    order do not affect the result. Rows with a null `lang` or no letters are skipped. A language
    missing from `families` forms its own family.

    The model must fit in a broadcast, which holds about a thousand classifiers: one per family and
    one per pair of languages within a family. A larger model raises `ValueError`.
    """
    valid_rows = labelled.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    ).select(F.struct("lang", F.xxhash64("text").alias("draw")).alias("pick"), "text")
    distinct_keys = store(valid_rows.select("pick").distinct())
    lang_counts = store(distinct_keys.groupBy("pick.lang").count())
    _require_broadcastable(machines=lang_counts.count() - 1)
    groups = _group_by_family((row.lang for row in lang_counts.collect()), families)

    languages = set(chain(*groups))
    ensembles = [
        [(group, languages.difference(group)) for group in groups if len(groups) > 1],
        *(list(combinations(zip(group), 2)) for group in groups),
    ]
    class_pairs = list(chain(*ensembles))
    _require_broadcastable(len(class_pairs))
    sample_keys = _sample_per_language(distinct_keys, lang_counts, texts_per_class)
    sample_keys = broadcast_if_small(sample_keys, len(languages) * texts_per_class, 64)
    sample = one_per_key(valid_rows.join(sample_keys, "pick"), "pick").select(
        "pick.*", "turn", "text"
    )
    weights = _train_classifiers(sample, class_pairs, texts_per_class)
    offsets = np.cumsum(list(map(len, ensembles)))
    between, *within = np.split(weights, offsets[:-1])
    return LanguageModel(groups, between, within)


def _sample_per_language(
    distinct_keys: DataFrame, lang_counts: DataFrame, sample_size: int
) -> DataFrame:
    """Return the `sample_size` keys with the lowest hashes per language, with their rank as `turn`.

    Hashes are uniform, so a language's text count gives a cutoff for them with a wide safety
    margin. Only keys below the cutoff are ranked, so frequent languages do not cause task skew.
    """
    quantile = F.col("pick.draw") / 2.0**64 + 0.5
    with_counts = distinct_keys.join(
        F.broadcast(lang_counts), F.col("pick.lang") == F.col("lang")
    )
    candidates = with_counts.filter(quantile * F.col("count") <= 2 * sample_size + 100)
    return top_n_per_group(
        candidates, ["lang"], "pick.draw", sample_size, "turn"
    ).select("pick", "turn")


def _require_broadcastable(machines: int) -> None:
    if not fits_broadcast(machines, 4 * FEATURES):
        raise ValueError(
            f"{machines} machines are too many for one model; use smaller families."
        )


def _group_by_family(
    languages: Iterable[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    family_of = {
        language: name for name, members in families.items() for language in members
    }
    groups = defaultdict(list)
    for language in sorted(languages):
        groups[family_of.get(language, (language,))].append(language)
    return list(groups.values())


def _train_classifiers(
    sample: DataFrame, machines: Sequence, texts_per_class: int
) -> np.ndarray:
    """Train one SVM per (positive, negative) pair of language groups in `machines`, in parallel."""
    assignments = (
        dict(
            lang=lang,
            machine=classifier_id,
            sign=sign,
            quota=math.ceil(texts_per_class / len(class_langs)),
        )
        for classifier_id, class_pair in enumerate(machines)
        for sign, class_langs in zip((1, -1), class_pair)
        for lang in class_langs
    )
    assignments = create_small_df(
        sample.sparkSession,
        assignments,
        "lang string, machine int, sign int, quota int",
    )
    schema = "lang string, turn int, indices array<binary>, values array<binary>"
    trained = (
        sample.mapInArrow(_vectorize_examples, schema)
        .join(F.broadcast(assignments), "lang")
        .filter("turn <= quota")
        .groupBy("machine")
        .applyInArrow(_train_classifier, "machine int, weights binary")
    )
    weights = np.zeros((len(machines), FEATURES), np.float32)
    for classifier_id, weight_bytes in trained.collect():
        weights[classifier_id] = np.frombuffer(weight_bytes, np.float32)
    return weights


def _words(text: str) -> list[bytes]:
    return text.lower().encode().translate(LETTERS_ONLY).split()


def _extract_features(words: list[bytes]) -> SparseFeatures:
    """Return the square roots of the hashed n-grams' relative frequencies, a sparse unit vector."""
    padded = b" ".join([b"", *words, b"   "])
    ngrams = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    masks = np.array(NGRAM_MASKS, np.uint32)[:, None]
    counts = 0
    for start in range(0, len(ngrams), NGRAMS_PER_STEP):
        hashes = ngrams[start : start + NGRAMS_PER_STEP].copy() & masks
        hashes *= np.uint32(HASH_MULTIPLIER)
        hashes >>= np.uint32(32 - FEATURE_BITS)
        counts += np.bincount(hashes.ravel(), minlength=FEATURES)
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(
        counts[indices] / (len(ngrams) * len(masks)), dtype=np.float32
    )


def _vectorize_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with bounded-size feature vectors for the full text and its excerpts."""
    for batch in batches:
        indices, values = [], []
        for text, text_hash in zip(batch["text"], batch["draw"].to_pylist()):
            words = _words(text.as_py())
            vectors = [_extract_features(words)]
            for length in EXCERPT_WORDS:
                start = text_hash % max(len(words) - length, 1)
                vectors.append(_extract_features(words[start : start + length]))
            indices.append(
                [vec_indices.astype(np.uint16).tobytes() for vec_indices, _ in vectors]
            )
            values.append([vec_values.tobytes() for _, vec_values in vectors])
        labels = {name: batch[name] for name in ("lang", "turn")}
        yield pa.record_batch(labels | {"indices": indices, "values": values})


def _train_classifier(examples: pa.Table) -> pa.Table:
    rows = examples.sort_by([("lang", "ascending"), ("turn", "ascending")]).to_pylist()
    signed_vectors = [
        (
            np.intp(np.frombuffer(indices, np.uint16)),
            row["sign"] * np.frombuffer(values, "f4"),
        )
        for row in rows
        for indices, values in zip(row["indices"], row["values"])
    ]
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": [fit_svm(signed_vectors).tobytes()],
        }
    )


def fit_svm(
    signed_vectors: Sequence[SparseFeatures], passes: int = SVM_PASSES
) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss to unit vectors multiplied by their labels.

    Uses dual coordinate descent (Hsieh et al., 2008). There is no intercept, so a text that
    resembles neither class has a margin near 0.
    """
    weights = np.zeros(FEATURES, np.float32)
    duals = [0.0] * len(signed_vectors)
    ridge = 1 / (2 * SVM_COST)
    rng = np.random.default_rng(0)
    for _ in range(passes):
        for i in rng.permutation(len(signed_vectors)).tolist():
            indices, values = signed_vectors[i]
            gradient = float(weights[indices] @ values) - 1 + ridge * duals[i]
            if step := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += step
                weights[indices] += step * values
    return weights


def _confidence(margin: float) -> float:
    return (1 + math.tanh(MARGIN_SCALE * margin / 2)) / 2


def _predict_one_vs_rest(
    machines: np.ndarray, features: SparseFeatures
) -> tuple[int, float]:
    """Return the class with the highest margin and a confidence based on the gap to the next."""
    if not len(machines):
        return 0, 1.0
    indices, values = features
    margins = (machines.take(indices, axis=1) @ values).tolist()
    second_best, best = sorted(margins)[-2:]
    return margins.index(best), _confidence((best - second_best) / 2)


def _predict_one_vs_one(
    machines: np.ndarray, num_classes: int, features: SparseFeatures
) -> tuple[int, float]:
    """Return the class with the most pairwise votes and a confidence based on its lowest margin."""
    indices, values = features
    class_margins = [[] for _ in range(num_classes)]
    margins = machines.take(indices, axis=1) @ values
    for (positive, negative), margin in zip(
        combinations(range(num_classes), 2), margins.tolist()
    ):
        class_margins[positive].append(margin)
        class_margins[negative].append(-margin)
    predicted = max(
        range(num_classes),
        key=lambda i: (sum(m > 0 for m in class_margins[i]), sum(class_margins[i])),
    )
    return predicted, _confidence(min(class_margins[predicted], default=math.inf))
