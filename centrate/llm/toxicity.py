"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning.

Moderators label toxic documents, but non-toxic ones are rarely labelled. Given the class ``prior`` (the fraction of
toxic text), the negative-class risk can still be estimated as the risk on unlabelled text minus ``prior`` times the
risk on confirmed toxic text. A flexible model drives this estimate below zero by overfitting the positive examples,
so it is clipped at zero (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The classifier is linear in binary term-presence features, where a *term* is a word or a word prefix (stem). Binary
features keep a short slur from being diluted in a long text, and stems match its inflected forms.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrate.llm.arrays import (
    binary_slices,
    flatten_bytes,
    odd_multipliers,
    ranks_within_groups,
    run_starts,
    split_batches,
    true_runs,
)
from centrate.llm.copies import with_duplicate_weights
from centrate.llm.corpus import TEXT
from centrate.llm.letters import SPACE, letter_codes
from centrate.llm.staging import Stage, staging

_STEM_LENGTHS = (4, 5, 7)
_TERM_BITS = 48
_TERM_SLOTS = 1 << 23
_TERM_COUNT_SCHEMA = "term long, n double, hits double"
_LETTER_MULTIPLIERS = odd_multipliers(64, family=6)
_END_OF_WORD = odd_multipliers(1, family=7)

_BYTES_PER_BATCH = 1 << 19
_ROWS_PER_BATCH = 2048
_PATTERN_BYTES_PER_TASK = 4 << 20
_LBFGS_HISTORY_SIZE = 10
_CONVERGENCE_STEPS = 5
_TOLERANCE = 2e-3


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the selected terms, and one weight per term followed by the intercept."""

    terms: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class _SparseBinaryMatrix:
    """A binary matrix in coordinate (COO) format that supports left and right multiplication by a vector."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    # Make NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, vector[self.rows], self.shape[1])


def train_toxicity_model(
    positive_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    *,
    min_evidence: float = 6.0,
    decay: float = 1.0,
) -> ToxicityModel:
    """Train on the ``text`` of confirmed toxic documents and an unlabelled corpus whose toxic fraction is ``prior``.

    A term is selected as a feature if it is overrepresented in the positive documents by a log-likelihood ratio of at
    least ``min_evidence``. No sampling is used: term counts and every optimiser step cover all rows, and only a few
    values per selected term are collected to the driver.

    Each group of exact or near duplicates counts once during feature selection. During fitting every duplicate counts,
    consistent with the prior. Null text is treated as empty, and other columns are ignored. If either DataFrame is
    empty, the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    with staging(positive_df.sparkSession, "toxicity") as stage:
        positive_df = stage(positive_df.select(TEXT, F.lit(1).alias("confirmed")))
        n_positive = positive_df.count()
        n_unlabelled = unlabelled_df.count()
        if not (n_positive and n_unlabelled):
            return ToxicityModel(
                np.empty(0, np.int64), np.array([log(prior / (1 - prior))])
            )
        train_df = unlabelled_df.select(TEXT, F.lit(0).alias("confirmed")).union(
            positive_df
        )
        terms = _select_informative_terms(train_df, min_evidence, stage)
        patterns = _compact_partitions(
            stage(
                _group_by_term_pattern(
                    train_df, terms, prior * n_unlabelled / n_positive
                )
            )
        )
        # Regularise towards 1 so a selected term signals toxicity by default, even if others explain all its examples.
        center = np.append(np.ones(len(terms)), -1)
        return ToxicityModel(
            terms,
            minimize_clipped_risk(
                lambda w: _aggregate_risks(patterns, w), center, decay
            ),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column, ranging from 0 (non-toxic) to 1 (toxic).

    The score depends only on the text, which is never truncated, so duplicates score the same and nulls in other
    columns have no effect. Null or empty text scores like any text with no selected terms. Empty input gives no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.terms, model.weights)
    )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        terms, weights = broadcast_model.value
        logits = np.concatenate(
            [presence @ weights for presence in _build_presence_matrices(texts, terms)]
        )
        return pa.array(_sigmoid(logits).round(9))

    return docs.withColumn("score", score(TEXT))


def compute_risks(
    features: np.ndarray | _SparseBinaryMatrix,
    n_unlabelled: np.ndarray,
    n_pos: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute a batch's contribution to the positive (toxic) risk and the estimated negative (non-toxic) risk.

    Each input row represents ``n_unlabelled`` documents, of which ``n_pos`` are estimated to be toxic. The first two
    result rows hold each risk's value followed by its gradient. The last two hold, in the gradient columns, the
    gradient and Hessian diagonal of a convex surrogate whose curvature bounds that of both risks.

    The loss is the absolute difference between score and label (sigmoid loss). With an unbounded loss, a few more
    positive documents than expected would outweigh many false positives.
    """
    scores = _sigmoid(features @ weights)
    derivs = scores * (1 - scores)
    n_neg = n_unlabelled - n_pos
    counts = np.maximum(n_pos, n_unlabelled)
    result = np.zeros((4, 1 + len(weights)))
    result[:2, 0] = n_pos @ (1 - scores), n_neg @ scores
    result[:, 1:] = [
        vec @ features
        for vec in (-n_pos * derivs, n_neg * derivs, counts * scores, counts * derivs)
    ]
    return result


def minimize_clipped_risk(
    risk_fn: Callable[[np.ndarray], np.ndarray], center: np.ndarray, decay: float
) -> np.ndarray:
    """Minimise ``pos_risk + max(0, neg_risk) + decay * |weights - center|^2 / 2`` with L-BFGS, one pass per evaluation.

    Memory is linear in the number of weights. Stops when the improvement over several steps is within the tolerance.
    """

    def evaluate(weights: np.ndarray) -> tuple[np.ndarray, float]:
        risks = risk_fn(weights)
        return (
            risks,
            risks[0, 0]
            + max(0, risks[1, 0])
            + decay * np.sum((weights - center) ** 2) / 2,
        )

    # Start from zero: at ``center``, a text with many terms would saturate the sigmoid and its gradient would vanish.
    weights = np.zeros(len(center))
    risks, objective = evaluate(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    objectives = deque([np.inf, objective], maxlen=1 + _CONVERGENCE_STEPS)
    while objectives[0] - objective > _TOLERANCE * max(objective, 1):
        neg_risk, (pos_grad, neg_grad, surrogate_grad, hessian_diag) = (
            risks[1, 0],
            risks[:, 1:],
        )
        pos_direction = -_apply_inverse_hessian(
            pos_grad + decay * (weights - center), hessian_diag + decay, history
        )
        neg_direction = -_apply_inverse_hessian(neg_grad, hessian_diag + decay, history)
        # Give the negative risk full weight unless the step would take it below zero; then scale it to end at zero.
        neg_scale = (neg_risk + neg_grad @ pos_direction) / max(
            -neg_grad @ neg_direction, 1e-12
        )
        step = pos_direction + np.clip(neg_scale, 0, 1) * neg_direction
        while not objective < objectives[-1]:
            if not np.abs(step).max() > 1e-6:
                return weights
            risks, objective = evaluate(candidate := weights + step)
            step = step / 4
        history.append(
            (
                candidate - weights,
                risks[2, 1:] - surrogate_grad + decay * (candidate - weights),
            )
        )
        objectives.append(objective)
        weights = candidate
    return weights


def _apply_inverse_hessian(
    grad: np.ndarray, hessian_diag: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to a gradient, using the Hessian diagonal as the initial approximation."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ grad / (step @ grad_diff))
        grad = grad - alphas[-1] * grad_diff
    result = grad / hessian_diag
    if history:
        step, grad_diff = history[-1]
        result *= step @ grad_diff / (grad_diff @ (grad_diff / hessian_diag))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result


def _aggregate_risks(patterns: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Sum ``compute_risks`` over all patterns, first within each partition and then with a tree reduction."""
    shape = 4, 1 + len(weights)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                data, offsets = flatten_bytes(chunk["pattern"])
                columns = data.view("<i4")
                rows = np.repeat(
                    np.arange(len(chunk)), np.diff(offsets) // columns.itemsize
                )
                features = _SparseBinaryMatrix(
                    rows, columns, (len(chunk), len(weights))
                )
                total += compute_risks(
                    features,
                    chunk["unlabelled"].to_numpy(),
                    chunk["toxic"].to_numpy(),
                    weights,
                )
        yield pa.record_batch({"sums": [total.tobytes()]})

    partial_sums = patterns.mapInArrow(sum_partition, "sums binary").rdd.map(
        lambda row: np.frombuffer(row.sums)
    )
    return partial_sums.treeReduce(np.add, depth=3).reshape(shape)


def _group_by_term_pattern(
    df: DataFrame, terms: np.ndarray, positive_weight: float
) -> DataFrame:
    """Aggregate documents with identical feature vectors into one row, keyed by their packed term indices."""
    broadcast_terms = df.sparkSession.sparkContext.broadcast(terms)

    @F.arrow_udf("binary")
    def encode_terms(texts: pa.Array) -> pa.Array:
        chunks = [
            binary_slices(
                presence.columns.astype("<i4"),
                np.append(run_starts(presence.rows), len(presence.rows)),
            )
            for presence in _build_presence_matrices(texts, broadcast_terms.value)
        ]
        return pa.concat_arrays(chunks).cast(pa.binary())

    n_unlabelled = F.count_if(F.col("confirmed") == 0)
    n_pos = F.sum("confirmed") * positive_weight
    return df.groupBy(encode_terms(TEXT).alias("pattern")).agg(
        n_unlabelled.alias("unlabelled"), n_pos.alias("toxic")
    )


def _compact_partitions(patterns: DataFrame) -> DataFrame:
    """Coalesce by data size so that rereading the patterns at each optimiser step does not launch many tiny tasks."""
    n_bytes = patterns.agg(F.sum(F.octet_length("pattern") + 16)).first()[0]
    return patterns.coalesce(ceil(n_bytes / _PATTERN_BYTES_PER_TASK))


def _select_informative_terms(
    df: DataFrame, min_evidence: float, stage: Stage
) -> np.ndarray:
    """Return sorted hashes of the terms overrepresented in positive documents. Duplicate documents count once.

    Unlabelled documents can only lower a term's log-likelihood ratio. Candidates are therefore selected from the
    positive documents alone, which avoids shuffling counts for the other terms in the corpus.
    """
    weighted_df, group_counts = with_duplicate_weights(df, "confirmed", stage)
    n_groups = dict(group_counts.collect())
    totals = [F.sum(name).alias(name) for name in ("n", "hits")]
    # Round so the result does not depend on floating-point summation order.
    rounded = [
        F.round(F.sum(name), 6).alias(f"rounded_{name}") for name in ("n", "hits")
    ]
    observed = F.col("rounded_hits")
    expected = F.greatest(F.col("rounded_n") - observed, F.lit(1)) * (
        n_groups[1] / n_groups[0]
    )
    llr = F.when(
        observed > expected, observed * F.log(observed / expected) - observed + expected
    )

    def filter_terms(counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy("term")
            .agg(*totals, *rounded)
            .where(llr >= min_evidence)
            .select(*counts.columns)
        )

    candidates = stage(
        filter_terms(
            weighted_df.where("confirmed = 1").mapInArrow(
                _count_terms, _TERM_COUNT_SCHEMA
            )
        )
    )
    # Staging frees the term-count shuffle files before the pattern aggregation writes its own.
    selected = stage(
        filter_terms(
            candidates.union(
                _count_candidates(weighted_df.where("confirmed = 0"), candidates)
            )
        )
    )
    return np.sort(selected.select("term").toArrow()["term"].to_numpy())


def _count_candidates(weighted_df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the candidate terms, along with any terms that collide with their hash slots.

    Broadcasts a boolean mask of slots. Unlike a list of candidates, its size is independent of the corpus.
    """
    slots = candidates.select(
        (F.col("term") % _TERM_SLOTS).cast("int").alias("slot")
    ).distinct()
    wanted_slots = np.zeros(_TERM_SLOTS, bool)
    wanted_slots[slots.toArrow()["slot"].to_numpy()] = True
    broadcast_slots = weighted_df.sparkSession.sparkContext.broadcast(wanted_slots)
    return weighted_df.mapInArrow(
        lambda batches: _count_terms(batches, broadcast_slots.value), _TERM_COUNT_SCHEMA
    )


def _count_terms(
    batches: Iterable[pa.RecordBatch], wanted_slots: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield each term's total (``n``) and positive (``hits``) document frequency per batch, weighted by ``share``."""
    for batch in split_batches(batches, 16 * _BYTES_PER_BATCH):
        pairs, offset = [], 0
        for chunk in split_batches([batch], _BYTES_PER_BATCH):
            doc_ids, terms = _extract_terms(chunk[TEXT].to_pylist())
            if wanted_slots is not None:
                mask = wanted_slots[terms % len(wanted_slots)]
                doc_ids, terms = doc_ids[mask], terms[mask]
            pairs.append(terms * len(batch) + doc_ids + offset)
            offset += len(chunk)
        pairs = np.sort(np.concatenate(pairs))
        terms, doc_ids = np.divmod(pairs[run_starts(pairs)], len(batch))
        starts = run_starts(terms)
        doc_weights = batch["share"].to_numpy()
        doc_freq = np.add.reduceat(doc_weights[doc_ids], starts)
        pos_doc_freq = np.add.reduceat(
            (doc_weights * batch["confirmed"].to_numpy())[doc_ids], starts
        )
        yield pa.record_batch(
            {"term": terms[starts], "n": doc_freq, "hits": pos_doc_freq}
        )


def _extract_terms(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every word and of each fixed-length prefix that fits within it."""
    codes, doc_ids = letter_codes(texts)
    starts, ends = true_runs(codes != SPACE).T
    lengths, doc_ids = ends - starts, doc_ids[starts]
    sums = np.zeros(lengths.sum() + 1, np.uint64)
    np.cumsum(
        codes[codes != SPACE]
        * _LETTER_MULTIPLIERS.take(ranks_within_groups(lengths), mode="clip"),
        out=sums[1:],
    )
    offsets = np.cumsum(lengths) - lengths
    term_chunks = [(doc_ids, sums[offsets + lengths] - sums[offsets] + _END_OF_WORD)]
    for length in _STEM_LENGTHS:
        long_enough = np.flatnonzero(lengths >= length)
        term_chunks.append(
            (
                doc_ids[long_enough],
                sums[offsets[long_enough] + length] - sums[offsets[long_enough]],
            )
        )
    doc_ids, hashes = map(np.concatenate, zip(*term_chunks))
    return doc_ids, (hashes >> 64 - _TERM_BITS).view(np.int64)


def _build_presence_matrices(
    texts: pa.Array, vocab: np.ndarray
) -> Iterator[_SparseBinaryMatrix]:
    """Yield a binary document-term matrix per batch, with sorted entries and a trailing intercept column of ones."""
    width = len(vocab) + 1
    hash_mask = (16 << width.bit_length()) - 1
    maybe_in_vocab = np.zeros(hash_mask + 1, bool)
    maybe_in_vocab[vocab & hash_mask] = True
    for batch in split_batches([pa.record_batch({TEXT: texts})], _BYTES_PER_BATCH):
        doc_ids, terms = _extract_terms(batch[TEXT].to_pylist())
        candidates = np.flatnonzero(maybe_in_vocab[terms & hash_mask])
        columns = vocab.searchsorted(terms[candidates])
        cells = (doc_ids[candidates] * np.int64(width) + columns)[
            vocab.take(columns, mode="clip") == terms[candidates]
        ]
        cells = np.sort(np.append(cells, np.arange(len(batch)) * width + len(vocab)))
        yield _SparseBinaryMatrix(
            *np.divmod(cells[run_starts(cells)], width), (len(batch), width)
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
