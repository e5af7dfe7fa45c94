"""Quality selection by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted, one to the target (documents
labelled high quality) and one to the whole raw corpus. A document's importance weight is its
likelihood ratio under the two models. Adding Gumbel noise to the log weights and keeping the top k
samples k documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    UserDefinedFunction,
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
)

from dockside.llm.documents import MAX_LABELLED_ROWS, sample_labels
from dockside.llm.tokens import (
    WORDS_AND_PUNCTUATION,
    Tokens,
    combine_hashes,
    rebatch_by_bytes,
    slice_by_bytes,
    tokenise,
)
from dockside.operators.windows import OrderedGroups, row_number
from dockside.sources.scratch import stage_with_metrics

# Pseudocount, in target occurrences, that shrinks each bucket's ratio towards the baseline ratio.
_SMOOTHING = 100.0

# Sentinel hashes for the start of a text and for any token that repeats the previous token.
_TEXT_START, _DITTO = 0, 1


def resample(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    buckets: int = 2**16,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `log_weight`, Gumbel-perturbed `sampling_key` and `kept` flag.

    Null or blank texts get a null weight and key, and are never kept. Duplicate rows share a key,
    and all rows tied with the k-th are kept. If there are no positive labels, all weights are
    equal. The texts are never shuffled.

    Args:
        labels: `(doc_id, label)`, with 1 for the target and 0 for low-quality documents.
        k: the number of documents to sample. Defaults to the number that best separates positive
            from negative labels, or to all documents if there are no negative labels.
        buckets: the number of hash buckets in each model.
        max_labelled_rows: a limit on the labelled rows used. The raw model uses all documents.
    """
    labels = sample_labels(labels, max_labelled_rows)
    texts = docs.select("doc_id", "text")
    log_ratios = _fit_log_ratios(texts.join(labels, "doc_id", "left"), buckets)
    uniform = (
        f"(shiftrightunsigned(xxhash64(doc_id, text, {seed}), 12) + 0.5D) / pow(2, 52)"
    )
    scored = docs.withColumn(
        "log_weight", _make_log_weight_udf(log_ratios)("text")
    ).withColumn("sampling_key", expr(f"log_weight - ln(-ln({uniform}))"))
    keys, metrics = stage_with_metrics(
        scored.select("doc_id", "sampling_key"), keys="count(sampling_key)"
    )
    keys = keys.filter("sampling_key IS NOT NULL")
    k = _select_sample_size(keys, labels) if k is None else min(k, metrics["keys"])
    ordering = OrderedGroups.whole_table(keys, metrics["keys"], ["sampling_key DESC"])
    ranked = ordering.annotate(keys.select("sampling_key"), place=row_number())
    threshold = ranked.filter(f"place <= {k}").select(F.min("sampling_key")).first()[0]
    return scored.withColumn(
        "kept", coalesce(col("sampling_key") >= threshold, lit(False))
    )


def _ngram_buckets(texts: pa.Array, buckets: int) -> tuple[Tokens, np.ndarray]:
    """Return the tokens and a 2-row array of buckets for the unigram and bigram ending at each."""
    tokens = tokenise(texts, WORDS_AND_PUNCTUATION)
    is_repeat = tokens.hashes == tokens.previous(tokens.hashes, _TEXT_START)
    unigrams = np.where(is_repeat, _DITTO, tokens.hashes)
    bigrams = combine_hashes(tokens.previous(unigrams, _TEXT_START), unigrams)
    return tokens, (np.stack([unigrams, bigrams]) % buckets).astype(np.int64)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * buckets, np.int64)
    for batch in rebatch_by_bytes(batches):
        tokens, ngrams = _ngram_buckets(batch["text"], buckets)
        in_target = np.repeat(batch["label"].fill_null(0).to_numpy(), tokens.counts)
        counts += np.bincount(
            (ngrams + in_target * buckets).ravel(), minlength=2 * buckets
        )
    non_target, target = counts.reshape(2, -1)
    nonzero = np.flatnonzero(non_target + target)
    yield pa.record_batch(
        {
            "bucket": nonzero,
            "raw": (non_target + target)[nonzero],
            "target": target[nonzero],
        }
    )


def _fit_log_ratios(docs: DataFrame, buckets: int) -> np.ndarray:
    """Estimate each bucket's log ratio of target probability to raw corpus probability."""
    count_fn = partial(_count_ngrams, buckets=buckets)
    counts = docs.select("text", "label").mapInArrow(
        count_fn, "bucket long, raw long, target long"
    )
    totals = counts.groupBy("bucket").sum("raw", "target").toArrow()
    raw, target = np.zeros((2, buckets))
    raw[totals["bucket"]], target[totals["bucket"]] = (
        totals["sum(raw)"],
        totals["sum(target)"],
    )
    expected = raw * target.sum() / max(raw.sum(), 1)
    # Buckets underrepresented in the target shift mass to the rest, so the baseline exceeds 1.
    is_baseline = target + _SMOOTHING > (expected + _SMOOTHING) / 2
    baseline_ratio = (target[is_baseline].sum() + 1) / (expected[is_baseline].sum() + 1)
    return np.log((target + _SMOOTHING * baseline_ratio) / (expected + _SMOOTHING))


def _make_log_weight_udf(log_ratios: np.ndarray) -> UserDefinedFunction:
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        tokens, ngrams = _ngram_buckets(texts, len(log_ratios))
        log_weights = tokens.sum_per_text(log_ratios[ngrams].sum(axis=0))
        return pa.array(log_weights, mask=tokens.counts == 0)

    @arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_log_weights(texts[chunk]) for chunk in slice_by_bytes(texts)]
        )

    return log_weight


def _select_sample_size(keys: DataFrame, labels: DataFrame) -> int:
    """Count the keys above the threshold that misclassifies the fewest labelled documents."""
    max_keys = (
        keys.join(labels, "doc_id").groupBy("doc_id", "label").max("sampling_key")
    )
    labelled = (
        max_keys.toDF("doc_id", "label", "key").drop("doc_id").toArrow().sort_by("key")
    )
    sorted_keys = labelled["key"].to_numpy()
    is_positive = labelled["label"].to_numpy() == 1
    num_rejected = (
        np.argmin(np.cumsum([0, *np.where(is_positive, 1, -1)]))
        if is_positive.any()
        else 0
    )
    if not num_rejected:
        return keys.count()
    lower = sorted_keys[num_rejected - 1]
    upper = sorted_keys[min(num_rejected, len(sorted_keys) - 1)]
    # Within the gap, keep the threshold away from 0, where short texts cluster for lack of signal.
    threshold = (lower + (min(upper, 0.0) if lower < 0 else upper)) / 2
    return keys.filter(col("sampling_key") > float(threshold)).count()
