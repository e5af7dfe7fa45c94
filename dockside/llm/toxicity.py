"""Toxicity scoring with two interpolated Kneser-Ney bigram models, one per class.

A text's score is its per-word log-likelihood ratio between the toxic and ordinary (non-toxic)
models, calibrated with a logistic curve that maps equal likelihoods to the base rate.

The toxic class has far less text, so independently trained models would mostly differ on rare
words. Instead, the classes share their backoff counts, and an n-gram gets class-specific counts
only if it is distinctive, meaning its usage differs significantly between the classes. Otherwise
both use the pooled count.

Both n-gram orders use continuation counts: each word or bigram counts once per distinct preceding
word. Thousands of duplicates of a document therefore carry little more weight than one copy.

Every word and bigram in the training data is counted and tested, with the bigrams stored in a Spark
table. Counts of non-distinctive bigrams cancel in the likelihood ratio, so exact scoring needs only
the distinctive bigrams and two ratios per word.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    coalesce,
    col,
    exp,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
)

from dockside.functions.expressions import alias_exprs
from dockside.llm.documents import MAX_LABELLED_ROWS, sample_labels
from dockside.llm.tokens import (
    SLICE_BYTES,
    WORDS_ONLY,
    Tokens,
    rebatch_by_bytes,
    slice_by_bytes,
    tokenise,
)
from dockside.sources.scratch import stage, staging_scope

DISCOUNT = 0.75

# Longer words are predicted in two steps, stem then full word, so inflected forms share statistics.
STEM_BYTES = 5

# An n-gram is distinctive if its toxic odds differ from the corpus odds by more than ODDS_FACTOR,
# with a margin of CONFIDENCE standard errors.
CONFIDENCE = 2.5
ODDS_FACTOR = 3.0

# Only words absent from the training data map to _UNKNOWN.
_UNKNOWN, _TEXT_START, _FIRST_WORD = 0, 1, 2

# Masses are summed in fixed point with this unit, so the result is independent of summation order.
_MASS_UNIT = 2.0**-24

# The calibration curve is linear in log-likelihood ratios below about this, and logarithmic above.
_RATIO_SCALE = 0.05


@dataclass(frozen=True)
class LanguageModels:
    """The per-class language models. In two-row arrays, row 0 is ordinary and row 1 is toxic.

    Attributes:
        vocabulary: the hashes of all training words, ordered by word id.
        bigrams: each training `bigram`, packed as `first_id * num_ids + second_id`, with its
            discounted `ordinary` and `toxic` counts and a `distinctive` flag.
        backoff_mass: the shared count reserved for the lower-order model, per context word.
        total_mass: the normalising constant over both orders and all words, per context word.
        continuation: each word's lower-order continuation weight.
    """

    vocabulary: np.ndarray
    bigrams: DataFrame
    backoff_mass: np.ndarray
    total_mass: np.ndarray
    continuation: np.ndarray

    def probabilities(
        self, context_ids: np.ndarray, word_ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the per-class probability of each word given its context word.

        `counts` holds the discounted bigram counts, with 0 for unseen bigrams.
        """
        backoff = self.backoff_mass[context_ids] * self.continuation[:, word_ids]
        return (counts + backoff) / self.total_mass[:, context_ids]


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier built from the log-likelihood ratios (toxic minus ordinary) of `LanguageModels`.

    Attributes:
        vocabulary: the hashes of all training words, ordered by word id.
        word_ratio: each word's contribution to the log-likelihood ratio.
        context_ratio: each word's additional contribution when it precedes another word.
        bigrams: the packed word ids of all distinctive bigrams.
        bigram_ratio: each distinctive bigram's adjustment to the per-word ratios, with a
            trailing 0 for all other bigrams.
        slope: the slope of the logistic calibration curve.
        base_rate: the fraction of training documents that are toxic.
    """

    vocabulary: np.ndarray
    word_ratio: np.ndarray
    context_ratio: np.ndarray
    bigrams: np.ndarray
    bigram_ratio: np.ndarray
    slope: float = 0.0
    base_rate: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `log_ratio` (toxic minus ordinary, per word), `score` from 0 to 1, and `predicted`.

        Texts that are null or have no words get a null ratio and score the base rate. No shuffle
        is required.
        """
        broadcast_fields = docs.sparkSession.sparkContext.broadcast(vars(self))

        @arrow_udf("double")
        def log_ratio(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return ToxicityModel(**broadcast_fields.value).log_ratios(batches)

        logit_offset = (
            asinh(coalesce("log_ratio", lit(0.0)) / _RATIO_SCALE) * self.slope
        )
        score = self.base_rate / (
            self.base_rate + (1 - self.base_rate) * exp(-logit_offset)
        )
        return (
            docs.withColumn("log_ratio", log_ratio("text"))
            .withColumn("score", score)
            .withColumn("predicted", (col("score") >= 0.5).cast("int"))
        )

    def log_ratios(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield each text's mean log-likelihood ratio per word, one array per batch."""
        vocabulary = pd.Index(self.vocabulary)
        bigrams = pd.Index(self.bigrams)

        def compute_ratios(texts: pa.Array) -> pa.Array:
            tokens, word_ids = _encode_word_ids(texts, vocabulary)
            context_ids = tokens.previous(word_ids, _TEXT_START)
            ratios = self.word_ratio[word_ids] + self.context_ratio[context_ids]
            ratios += self.bigram_ratio[
                bigrams.get_indexer(context_ids * len(self.word_ratio) + word_ids)
            ]
            mean_ratios = tokens.sum_per_text(ratios) / np.maximum(tokens.counts, 1)
            return pa.array(mean_ratios, mask=tokens.counts == 0)

        for texts in batches:
            yield pa.concat_arrays(
                [compute_ratios(texts[chunk]) for chunk in slice_by_bytes(texts)]
            )


def fit(
    docs: DataFrame, labels: DataFrame, max_labelled_rows: int = MAX_LABELLED_ROWS
) -> ToxicityModel:
    """Train and calibrate a toxicity model from the labelled documents' n-gram counts.

    Unless both classes are present, every text scores the fraction of toxic labels, or 0 if there
    are no labels. Duplicate rows count once.

    Args:
        labels: `(doc_id, label)`, with 1 for toxic documents and 0 for ordinary ones.
        max_labelled_rows: the limit on labelled rows used for training.
    """
    with staging_scope():
        sampled_labels = sample_labels(labels, max_labelled_rows)
        train_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        model = _compute_likelihood_ratios(fit_language_models(train_docs))
        doc_ratios = model.score(train_docs).groupBy("doc_id", "label").max("log_ratio")
        scored = (
            doc_ratios.toDF("doc_id", "label", "log_ratio").toArrow().sort_by("doc_id")
        )
    base_rate = pc.mean(scored["label"]).as_py() or 0.0
    return replace(
        model, slope=_fit_slope(scored.drop_null(), base_rate), base_rate=base_rate
    )


def fit_language_models(train_docs: DataFrame) -> LanguageModels:
    """Fit both language models on all n-grams of `(text, label)` rows, staging the counts."""
    vocabulary = _build_vocabulary(train_docs)
    num_ids = _FIRST_WORD + len(vocabulary)
    counts = stage(_count_bigram_predecessors(train_docs, vocabulary))
    predecessor_exprs = (
        "int(uses > toxic) + int(toxic > 0)",
        "int(toxic > 0)",
        "int(toxic = uses)",
    )
    predecessor_counts, *toxic_counts = _sums_per_word(
        counts, f"bigram % {num_ids}", num_ids, *predecessor_exprs
    )
    total_count, toxic_total = (
        total or 0 for total in counts.groupBy().sum("uses", "toxic").first()
    )

    toxic_share = (toxic_total + 0.5) / (total_count + 1)
    # Redistribute the mass discounted from observed words uniformly over the vocabulary.
    uniform_mass = (DISCOUNT * np.count_nonzero(predecessor_counts) + 1) / num_ids
    pooled = np.maximum(predecessor_counts - DISCOUNT, 0) + uniform_mass
    word_shares, _ = _toxic_shares(
        predecessor_counts, *toxic_counts, toxic_share, toxic_share
    )
    continuation = pooled / pooled.sum() * _class_lifts(word_shares, toxic_share)

    broadcast_shares = train_docs.sparkSession.sparkContext.broadcast(word_shares)
    bigrams = counts.mapInArrow(
        partial(
            _compute_bigram_masses, word_shares=broadcast_shares, overall=toxic_share
        ),
        "bigram bigint, ordinary double, toxic double, distinctive boolean",
    )
    fixed_point_exprs = (
        f"bigint({mass} / {_MASS_UNIT})" for mass in ("ordinary", "toxic")
    )
    successor_counts, *mass_units = _sums_per_word(
        bigrams, f"bigram div {num_ids}", num_ids, "1", *fixed_point_exprs
    )
    backoff_mass = DISCOUNT * np.maximum(successor_counts, 1)
    # Normalise both orders together so that the pooled counts cancel in the likelihood ratio.
    total_mass = np.stack(mass_units) * _MASS_UNIT + np.outer(
        continuation.sum(axis=1), backoff_mass
    )
    return LanguageModels(vocabulary, bigrams, backoff_mass, total_mass, continuation)


def _tokenise_words(texts: pa.Array) -> Tokens:
    return tokenise(pc.utf8_lower(texts), WORDS_ONLY, STEM_BYTES)


def _encode_word_ids(
    texts: pa.Array, vocabulary: pd.Index
) -> tuple[Tokens, np.ndarray]:
    tokens = _tokenise_words(texts)
    indices = vocabulary.get_indexer(tokens.hashes.view(np.int64))
    return tokens, np.where(indices < 0, _UNKNOWN, indices + _FIRST_WORD)


def _build_vocabulary(train_docs: DataFrame) -> np.ndarray:
    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, 4 * SLICE_BYTES):
            yield pa.record_batch(
                {
                    "word": pd.unique(
                        _tokenise_words(batch["text"]).hashes.view(np.int64)
                    )
                }
            )

    words = (
        train_docs.select("text").mapInArrow(extract_words, "word bigint").distinct()
    )
    return np.sort(words.toArrow()["word"].to_numpy())


def _extract_labelled_trigrams(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, shift: int
) -> Iterator[pa.RecordBatch]:
    vocab_index = pd.Index(vocabulary.value)
    for batch in rebatch_by_bytes(batches, 2 * SLICE_BYTES):
        tokens, word_ids = _encode_word_ids(batch["text"], vocab_index)
        context_ids = tokens.previous(word_ids, _TEXT_START)
        bigrams = context_ids * (_FIRST_WORD + len(vocab_index)) + word_ids
        labels = np.repeat(batch["label"].to_numpy(), tokens.counts)
        low_bits = (
            bigrams << shift | tokens.previous(context_ids, _TEXT_START) << 1 | labels
        )
        packed = np.stack([low_bits, bigrams >> (64 - shift)])[:, np.argsort(low_bits)]
        is_first = np.diff(packed, prepend=-1).any(axis=0)
        yield pa.record_batch(
            [column[is_first] for column in packed], ["trigram", "overflow"]
        )


def _count_bigram_predecessors(
    train_docs: DataFrame, vocabulary: np.ndarray
) -> DataFrame:
    """Count each bigram's distinct predecessors.

    `uses` counts a predecessor once per class it appears in, `toxic` counts those seen in toxic
    texts, and `only_toxic` counts those seen exclusively in toxic texts.
    """
    # Pack the bigram above its predecessor and label bits, overflowing into a second bigint.
    shift = (_FIRST_WORD + len(vocabulary)).bit_length() + 1
    broadcast_vocab = train_docs.sparkSession.sparkContext.broadcast(vocabulary)
    trigrams = train_docs.select("text", "label").mapInArrow(
        partial(_extract_labelled_trigrams, vocabulary=broadcast_vocab, shift=shift),
        "trigram bigint, overflow bigint",
    )
    # Trigrams are deduplicated per batch before the shuffle, limiting skew from frequent bigrams.
    bigram = shiftleft("overflow", 64 - shift) + shiftrightunsigned("trigram", shift)
    return (
        trigrams.repartition(bigram)
        .select(bigram.alias("bigram"), "trigram")
        .groupBy("bigram", shiftright("trigram", 1))
        .agg(*alias_exprs(some="max(trigram & 1)", every="min(trigram & 1)"))
        .groupBy("bigram")
        .agg(
            *alias_exprs(
                uses="sum(1 + some - every)", toxic="sum(some)", only_toxic="sum(every)"
            )
        )
    )


def _compute_bigram_masses(
    batches: Iterator[pa.RecordBatch], word_shares: Broadcast, overall: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bigrams, counts, *toxic_counts = (column.to_numpy() for column in batch.columns)
        fallback_shares = word_shares.value[bigrams % len(word_shares.value)]
        shares, distinctive = _toxic_shares(
            counts, *toxic_counts, overall, otherwise=fallback_shares
        )
        ordinary, toxic = (counts - DISCOUNT) * _class_lifts(shares, overall)
        yield pa.record_batch(
            {
                "bigram": bigrams,
                "ordinary": ordinary,
                "toxic": toxic,
                "distinctive": distinctive,
            }
        )


def _compute_likelihood_ratios(models: LanguageModels) -> ToxicityModel:
    def log_ratio(per_class: np.ndarray) -> np.ndarray:
        return np.log(per_class[1] / per_class[0]).astype(np.float32)

    distinctive = models.bigrams.where("distinctive").select(
        "bigram", "ordinary", "toxic"
    )
    bigrams, *counts = (column.to_numpy() for column in distinctive.toArrow().columns)
    word_ratio = log_ratio(models.continuation)
    context_ratio = -log_ratio(models.total_mass)
    context_ids, word_ids = np.divmod(bigrams, len(word_ratio))
    total_ratio = log_ratio(
        models.probabilities(context_ids, word_ids, np.stack(counts))
    )
    bigram_ratio = np.pad(
        total_ratio - word_ratio[word_ids] - context_ratio[context_ids], (0, 1)
    )
    return ToxicityModel(
        models.vocabulary, word_ratio, context_ratio, bigrams, bigram_ratio
    )


def _sums_per_word(
    counts: DataFrame, word_id_expr: str, size: int, *value_exprs: str
) -> np.ndarray:
    """Sum each expression by word id, returning one row per expression and one column per id."""
    aggregated = counts.groupBy(F.expr(word_id_expr)).agg(
        *(F.sum(F.expr(expr)) for expr in value_exprs)
    )
    word_ids, *columns = (column.to_numpy() for column in aggregated.toArrow().columns)
    sums = np.zeros((len(value_exprs), size))
    sums[:, word_ids] = columns
    return sums


def _toxic_shares(
    total_counts: np.ndarray,
    toxic_counts: np.ndarray,
    toxic_only_counts: np.ndarray,
    overall: float,
    otherwise: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the toxic share of each n-gram's pooled count and a mask of distinctive n-grams.

    Non-distinctive n-grams fall back to `otherwise`. A frequent n-gram occurs with most of its
    predecessors in both classes regardless of class imbalance, so only predecessors absent from
    ordinary texts count as evidence of toxicity.
    """

    def z_score(factor: float, count: np.ndarray) -> np.ndarray:
        share = (count + 0.5) / (total_counts + 1)
        threshold = overall * factor / (1 + overall * (factor - 1))
        toxic_term = np.log(share / threshold)
        ordinary_term = np.log((1 - share) / (1 - threshold))
        log_ratio = count * toxic_term + (total_counts - count) * ordinary_term
        return np.sign(share - threshold) * np.sqrt(2 * np.maximum(log_ratio, 0))

    is_toxic = z_score(ODDS_FACTOR, toxic_only_counts) > CONFIDENCE
    is_ordinary = z_score(1 / ODDS_FACTOR, toxic_counts) < -CONFIDENCE
    distinctive = (is_toxic | is_ordinary) & (total_counts > 1)
    return (
        np.where(distinctive, (toxic_counts + 0.5) / (total_counts + 1), otherwise),
        distinctive,
    )


def _class_lifts(toxic_shares: np.ndarray, overall: float) -> np.ndarray:
    """Return factors that convert pooled counts to per-class counts, scaled to the corpus size."""
    return np.stack([(1 - toxic_shares) / (1 - overall), toxic_shares / overall])


def _fit_slope(scored: pa.Table, base_rate: float) -> float:
    """Fit the logistic slope by Newton's method. A small L2 penalty keeps it finite."""
    if base_rate in (0, 1):
        return 0.0
    labels = scored["label"].to_numpy()
    intercept = np.log(base_rate / (1 - base_rate))
    ratios = np.arcsinh(scored["log_ratio"].to_numpy() / _RATIO_SCALE)
    slope = 0.0
    penalty = 0.01
    for _ in range(30):
        probs = (1 + np.tanh((intercept + slope * ratios) / 2)) / 2
        gradient = ratios @ (labels - probs) - penalty * slope
        slope += np.clip(
            gradient / (ratios**2 @ (probs * (1 - probs)) + penalty), -1, 1
        )
    return max(float(slope), 0.0)
