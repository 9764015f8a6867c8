"""Quality filtering: heuristic length and repetition rules, then a classifier trained on labelled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.llm import classifier
from liftboard.llm.arrays import buffers
from liftboard.llm.classifier import Classifier
from liftboard.llm.words import Words, valid_ngram_mask
from liftboard.llm.workers import map_text
from liftboard.operators.bounds import broadcast_if_few
from liftboard.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
MAX_LABELLED_ROWS = 20_000
_ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 50
    max_repeated_percent: int = 50
    min_probability: float = 0.5


def _factorize_pairs(groups: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Assign a dense integer id to each distinct (group, code) pair."""
    return (
        pa.array(groups.astype(np.int64) << 32 | codes)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count, per text, the words covered by an n-gram that occurs more than once in that text."""
    starts = np.flatnonzero(valid_ngram_mask(words.owners, REPEAT_WINDOW))
    ngram_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids = _factorize_pairs(ngram_ids, words.codes[starts + offset])
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.per_text))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count, per text, the non-blank lines that duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.greater(
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())), 0
    )
    text_indices = lines.value_parent_indices().filter(has_word).to_numpy()
    line_ids = _factorize_pairs(
        text_indices,
        lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy(),
    )
    return np.bincount(
        np.delete(text_indices, np.unique(line_ids, return_index=True)[1]),
        minlength=len(texts),
    )


def _compute_metrics(
    texts: pa.Array, words: Words, thresholds: Thresholds
) -> dict[str, np.ndarray]:
    data, offsets = buffers(texts)
    symbol_positions = np.flatnonzero(
        np.isin(data, np.frombuffer(SYMBOLS, np.uint8), kind="table")
    )
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    n_words = words.per_text
    n_repeated = _count_repeated_words(words)
    return {
        "n_words": n_words,
        "word_chars": np.bincount(words.owners, word_lengths, len(texts)).astype(
            np.int64
        ),
        "n_symbols": np.diff(symbol_positions.searchsorted(offsets)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeated,
        "base_failed": (n_words < thresholds.min_words)
        | (100 * n_repeated > thresholds.max_repeated_percent * n_words),
    }


def train(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: Thresholds = Thresholds(),
    max_rows: int = MAX_LABELLED_ROWS,
) -> Classifier:
    """Fit the classifier on the full text of at most ``max_rows`` labelled documents, sampled by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality``: 1 is good, 0 is bad, and other values are treated as unlabelled.
    Conflicting labels resolve to the minimum, and duplicate ids to the lexicographically greatest text. Documents
    that fail the heuristic rules are excluded, since they are rejected regardless of the classifier. If either
    class has no examples, the classifier rejects nothing.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1) & F.isnotnull("doc_id"))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    sampled_labels = broadcast_if_few(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows), max_rows
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
    )
    examples = examples.agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))

    def passes_rules(texts: pa.Array) -> pa.Array:
        return pa.array(
            ~_compute_metrics(texts, Words.of(texts), thresholds)["base_failed"]
        )

    return classifier.fit(
        materialize(
            examples.filter(map_text("text", passes_rules, "boolean")).select(
                "text", "label"
            )
        )
    )


def _assessment_column(
    docs: DataFrame, model: Classifier, thresholds: Thresholds
) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def assess_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        metrics = _compute_metrics(texts, words, thresholds)
        probability = model_bc.value.probabilities(texts, words)
        keep_mask = ~metrics["base_failed"] & (
            probability >= thresholds.min_probability
        )
        return pa.record_batch(
            {**metrics, "kept": keep_mask, "probability": probability}
        ).to_struct_array()

    return map_text("text", assess_batch, _ASSESSMENT_SCHEMA, classifier.SLICE_BYTES)


def assess(
    docs: DataFrame, model: Classifier, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute quality metrics and a filter decision from each row's full text, without a shuffle.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier one), ``n_repeat_words`` (words in trigrams that occur more than once),
    ``base_failed`` (too short or too repetitive), ``kept`` and the ``probability`` that the text is good.

    Null and empty texts have no words and fail. Thresholds are inclusive. Rows are scored independently, even if
    their ids are null or duplicated. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return docs.select(
        "doc_id", _assessment_column(docs, model, thresholds).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, model: Classifier, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that :func:`assess` marks as ``kept``, with all input columns."""
    return docs.filter(_assessment_column(docs, model, thresholds)["kept"])
