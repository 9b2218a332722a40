"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random bipolar (+1/-1) vector. A trigram vector *binds* its letter vectors by rotating each
by its position and multiplying them element-wise. A profile *bundles* trigram vectors by summing them. Vectors of
different trigrams are nearly orthogonal, so texts in the same language have profiles with high cosine similarity.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrate.llm.arrays import odd_multipliers, run_starts, mix_hash64, split_batches
from centrate.llm.corpus import TEXT, Annotated, text_or_empty, unique_column_name
from centrate.llm.letters import SPACE, letter_codes
from centrate.llm.staging import staging
from centrate.operators.small_data import collect_at_most, join_lookup

UNDETERMINED = "und"

_CHANCE_SCORE = 0.05

_CODE_POINT_BITS = 21
_TRIGRAMS_PER_BATCH = 2048
_DOCUMENTS_PER_BATCH = 128
_BYTES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LanguageProfiles:
    """An L2-normalised prototype vector for each language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's closest language and its cosine similarity, with negative values clipped to 0."""
        text_indices, trigrams = _extract_trigrams(texts)
        profiles = _bundle_trigrams(
            text_indices, trigrams, len(texts), self.prototypes.shape[1]
        ).astype(float)
        norms = np.linalg.norm(profiles, axis=1)
        # The last column is a sentinel for UNDETERMINED, selected only if the profile is zero or no prototypes exist.
        cosines = np.column_stack(
            [
                profiles @ self.prototypes.T / norms.clip(min=1)[:, None],
                np.where(norms, -2, 2),
            ]
        )
        scores = cosines[:, :-1].max(axis=1, initial=0).clip(max=1).round(9)
        return (
            np.array([*self.languages, UNDETERMINED], object)[cosines.argmax(axis=1)],
            scores,
        )


def fit_language_profiles(
    docs: DataFrame,
    label_col: str = "lang",
    dimensions: int = 2048,
    max_languages: int = 2000,
) -> LanguageProfiles:
    """Fit one prototype vector per language by bundling the trigrams of its labelled texts.

    Rows with a null label or no letters are ignored; duplicate rows are counted each time. Only the prototypes are
    collected to the driver, and an error is raised if there are more than ``max_languages``.
    """
    if dimensions < 256 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 256")
    labelled = docs.select(docs[label_col].cast("string").alias("lang"), TEXT).dropna()
    trigram_counts = labelled.mapInArrow(
        _count_trigrams, "lang string, trigram long, n long"
    )
    weights = trigram_counts.groupBy("lang", "trigram").agg(
        F.round(F.sqrt(F.sum("n"))).alias("weight")
    )
    partials = weights.mapInArrow(
        lambda rows: _partial_prototypes(rows, dimensions),
        "lang string, sums array<double>",
    )
    totals = (
        partials.select("lang", F.posexplode("sums"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    vectors = totals.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"]
    )
    rows = sorted(collect_at_most(vectors, max_languages, "languages"))
    prototypes = np.array([vector for _, vector in rows]).reshape(len(rows), dimensions)
    norms = np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageProfiles(
        tuple(lang for lang, _ in rows), prototypes / norms.clip(min=1)
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, overwriting existing columns with those names.

    Predictions depend only on the text, which is never truncated, so duplicate rows get the same result and nulls in
    other columns have no effect. Texts that are null or have no letters get ``und`` and 0, as do all texts if
    ``profiles`` is empty. Ties go to the language that sorts first. Empty input returns an empty DataFrame.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        (profiles.languages, profiles.prototypes)
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        model = LanguageProfiles(*broadcast_profiles.value)
        batches = split_batches(
            [pa.record_batch({TEXT: texts})], _BYTES_PER_BATCH, _DOCUMENTS_PER_BATCH
        )
        languages, scores = map(
            np.concatenate,
            zip(*(model.identify(batch[TEXT].to_pylist()) for batch in batches)),
        )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )

    annotated = Annotated.computed(docs, predict_language(TEXT))
    return annotated.with_columns(
        {"lang_pred": annotated["lang_pred"], "score": annotated["score"]}
    )


def filter_by_language_score(
    predictions: DataFrame,
    min_score: float = _CHANCE_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep ``identify_languages`` rows scoring at least ``min_score`` in ``languages`` (default: any known language).

    The default threshold is just above the chance similarity of unrelated vectors, to avoid dropping short texts.
    Unknown languages that use the same alphabet also pass it; use ``filter_known_languages`` to exclude those.
    """
    is_allowed = (
        F.col("lang_pred") != UNDETERMINED
        if languages is None
        else F.col("lang_pred").isin(list(languages))
    )
    return predictions.where(is_allowed & (F.col("score") >= min_score))


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, label_col: str = "lang"
) -> DataFrame:
    """Return the rows whose text is in a known language, unchanged. ``profiles`` must be fitted on the same rows.

    A text must reach about half the typical score of labelled texts of the same language and size. Size is the number
    of distinct trigrams, so short or repetitive texts have a lower threshold. Each row is filtered on its text alone,
    regardless of its label. Texts that are null or have no letters are dropped. Empty input returns an empty DataFrame.
    """

    @F.arrow_udf("long")
    def size_udf(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({TEXT: texts})], _BYTES_PER_BATCH)
        return pa.array(
            np.concatenate(
                [_count_distinct_trigrams(batch[TEXT].to_pylist()) for batch in batches]
            )
        )

    digest_col = unique_column_name(docs, "digest")
    keyed = docs.withColumn(digest_col, F.unhex(F.sha2(text_or_empty(), 256)))
    texts = keyed.select(
        digest_col,
        keyed[label_col].cast("string").alias("lang"),
        TEXT,
        size_udf(TEXT).alias("size"),
    )
    with staging(docs.sparkSession, "language-scores") as stage:
        scored = stage(identify_languages(texts, profiles).drop(TEXT))
        rejected = (
            scored.where(F.col("score") < _score_threshold(scored, profiles))
            .select(digest_col)
            .distinct()
        )
        return join_lookup(keyed, rejected, [digest_col], "left_anti").drop(digest_col)


def _score_threshold(scored: DataFrame, profiles: LanguageProfiles) -> Column:
    """Return half the typical score for each row's language and size, minus a noise margin, floored at chance level."""
    curves = _median_scores_by_size(scored, len(profiles.languages))
    noise = 3 / np.sqrt(profiles.prototypes.shape[1])

    @F.arrow_udf("double")
    def compute_threshold(languages: pa.Array, sizes: pa.Array) -> pa.Array:
        typical_scores = np.zeros(len(sizes))
        for lang in curves.keys() & languages.unique().to_pylist():
            lang_mask = pc.equal(languages, lang).to_numpy(zero_copy_only=False)
            sqrt_sizes = np.sqrt(sizes.to_numpy()[lang_mask])
            typical_scores[lang_mask] = np.interp(sqrt_sizes, *curves[lang])
        return pa.array((typical_scores / 2 - noise).clip(min=_CHANCE_SCORE))

    return compute_threshold("lang_pred", "size")


def _median_scores_by_size(
    scored: DataFrame, n_languages: int
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return a curve per language of the adjusted median score of its labelled texts against sqrt(size), from zero.

    Scores initially grow in proportion to sqrt(size), so sizes with no labelled texts can be interpolated linearly.
    """
    size_bins = scored.where("lang IS NOT NULL AND size > 0").groupBy(
        "lang", F.floor(F.log2("size")).alias("octave")
    )
    # Round to limit the number of distinct scores that the exact median holds in memory.
    medians = size_bins.agg(
        F.avg("size"), F.sum("size"), F.median(F.round("score", 3))
    ).drop("octave")
    points_by_lang, curves = {}, {}
    for lang, *point in sorted(
        collect_at_most(medians, 32 * n_languages, "sizes of labelled texts")
    ):
        points_by_lang.setdefault(lang, [(0, 0, 0)]).append(point)
    for lang, points in points_by_lang.items():
        sizes, totals, scores = np.array(points).T
        # A text's own contribution to the prototype inflates its score, especially in languages with few examples.
        debiased_scores = np.sqrt((scores**2 - sizes / totals.sum()).clip(min=0))
        # Keep the curve monotonic: gibberish has more distinct trigrams than real text and would set its own threshold.
        curves[lang] = np.sqrt(sizes), np.maximum.accumulate(debiased_scores)
    return curves


def _count_distinct_trigrams(texts: Sequence[str | None]) -> np.ndarray:
    text_indices, trigrams = _extract_trigrams(texts)
    pairs = np.sort(
        pa.array(trigrams).dictionary_encode().indices.to_numpy() * np.int64(len(texts))
        + text_indices
    )
    return np.bincount(pairs[run_starts(pairs)] % len(texts), minlength=len(texts))


def _extract_trigrams(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return each letter's text index and the trigram centred on that letter, packed into one integer."""
    codes, text_indices = letter_codes(texts)
    positions = np.flatnonzero(codes != SPACE)
    before, letter, after = (
        codes[positions + shift].astype(np.int64) for shift in (-1, 0, 1)
    )
    return (
        text_indices[positions],
        (before << _CODE_POINT_BITS | letter) << _CODE_POINT_BITS | after,
    )


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit vectors, storing -1 as 1 and +1 as 0 so that multiplication becomes XOR."""
    vectors = np.zeros((len(trigrams), dimensions // 64), np.uint64)
    for pos in range(3):
        letters, inverse = np.unique(
            trigrams >> pos * _CODE_POINT_BITS & 2**_CODE_POINT_BITS - 1,
            return_inverse=True,
        )
        letter_vectors = mix_hash64(
            letters.astype(np.uint64)[:, None]
            + odd_multipliers(dimensions // 64, family=5)
        )
        vectors ^= np.roll(letter_vectors, pos, axis=1)[inverse]
    return np.unpackbits(vectors.view(np.uint8), axis=1)


def _weighted_sums(
    weights: np.ndarray, trigrams: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of trigram vectors for each row of weights. Exact for integer-valued weights."""
    negatives = weights @ _encode_trigrams(trigrams, dimensions).astype(weights.dtype)
    return weights.sum(axis=1, keepdims=True) - 2 * negatives


def _bundle_trigrams(
    text_indices: np.ndarray, trigrams: np.ndarray, n_texts: int, dimensions: int
) -> np.ndarray:
    """Sum each text's trigram vectors, weighted by sqrt(count) so that common or repeated words do not dominate."""
    encoded = pa.array(trigrams).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    profiles = np.zeros((n_texts, dimensions), np.float32)
    for start in range(0, len(distinct), _TRIGRAMS_PER_BATCH):
        batch = distinct[start : start + _TRIGRAMS_PER_BATCH]
        mask = (codes >= start) & (codes < start + len(batch))
        counts = np.bincount(
            text_indices[mask] * len(batch) + (codes[mask] - start),
            minlength=n_texts * len(batch),
        )
        weights = np.sqrt(counts, dtype=np.float32).round().reshape(n_texts, -1)
        profiles += _weighted_sums(weights, batch, dimensions)
    return profiles


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in split_batches(
                [batch.filter(pc.field("lang") == lang)], 1 << 20
            ):
                trigrams, counts = (
                    pa.array(_extract_trigrams(chunk[TEXT].to_pylist())[1])
                    .value_counts()
                    .flatten()
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "trigram": trigrams,
                        "n": counts,
                    }
                )


def _partial_prototypes(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        lang_indices, trigrams, weights = (
            a.to_numpy() for a in (languages.indices, batch["trigram"], batch["weight"])
        )
        sums = np.zeros((len(languages.dictionary), dimensions))
        for start in range(0, len(batch), _TRIGRAMS_PER_BATCH):
            chunk = slice(start, start + _TRIGRAMS_PER_BATCH)
            lang_mask = lang_indices[chunk] == np.arange(len(sums))[:, None]
            sums += _weighted_sums(
                lang_mask * weights[chunk], trigrams[chunk], dimensions
            )
        yield pa.record_batch({"lang": languages.dictionary, "sums": list(sums)})
