"""Document quality scoring by co-training (Blum and Mitchell, 1998).

One classifier uses content features and another uses metadata features (``quality_views``). In each round both
score all unlabelled documents, and each model's most confident predictions become pseudo-labels for the other.
Held-out labelled documents are then used to calibrate each view and fit the weights that blend the two.

The texts are read once; each round scans a staged table of a few hundred bytes per document. The models are fitted
on the driver, on a sample whose size is bounded by the settings.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import quoted
from tillroll.llm.arrays import mix64
from tillroll.llm.corpus import (
    binary_labels,
    bounded_sample,
    document_id,
    sanitized_text,
)
from tillroll.llm.logistic import LogisticModel, fit_logistic, sigmoid
from tillroll.llm.quality_views import (
    CONTENT_FEATURES,
    METADATA_FEATURES,
    content_view,
    metadata_view,
)
from tillroll.llm.tasks import (
    Columns,
    map_partitions,
    map_texts,
    stage_and_clean_shuffle,
)
from tillroll.llm.words import to_binary_array, tokenize_whitespace, to_byte_buffer
from tillroll.operators.ordering import top_n_rows

_VIEW_DIMENSIONS = {"content": CONTENT_FEATURES, "metadata": METADATA_FEATURES}
_OTHER_VIEW = {"content": "metadata", "metadata": "content"}
_L2_PENALTY = 0.3
_CALIBRATION_PARTS = 4

Examples = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training settings. ``max_examples`` limits the number of labelled rows used for fitting.

    In each round a view pseudo-labels up to ``taught_per_round`` more documents for the other, following the label
    distribution. Each needs a predicted probability of at least ``confidence`` and has sample weight ``taught_weight``.
    """

    max_examples: int = 20_000
    rounds: int = 3
    taught_per_round: int = 2_000
    confidence: float = 0.95
    taught_weight: float = 0.25


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = ("source", "lang"),
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted``, ``content_score`` and ``metadata_score`` for each input row.

    Scores are probabilities that ``labels.quality`` is 1, and ``predicted`` is 1 when ``score`` is at least 0.5.
    Null or conflicting labels are ignored; with no labels, every score is 0.5. Null text is treated as empty, and
    null metadata as a distinct value. Null and duplicate ids are preserved. Other columns are ignored, and empty
    input produces empty output.
    """
    fields = F.array(
        *(F.xxhash64(F.lit(name), quoted(name)) for name in metadata_columns)
    ).cast("array<long>")
    rows = documents.select(document_id(), sanitized_text(), fields.alias("fields"))
    views = map_texts(
        rows, _extract_features, "doc_id long, content binary, metadata binary"
    )
    views = stage_and_clean_shuffle(
        views.join(binary_labels(labels, "quality"), "doc_id", "left")
    )

    examples = bounded_sample(
        views.filter("label IS NOT NULL"), settings.max_examples
    ).toArrow()
    is_holdout = mix64(examples["doc_id"].to_numpy()) % _CALIBRATION_PARTS == 0
    models = co_train(
        examples.filter(~is_holdout), views.filter("label IS NULL"), settings
    )
    calibrated, blend = _calibrate(models, examples.filter(is_holdout))

    schema = "doc_id long, score double, predicted int, content_score double, metadata_score double"
    return map_partitions(
        views.drop("label"), partial(_score_batches, calibrated, blend), schema
    )


def co_train(
    examples: pa.Table, unlabelled: DataFrame, settings: CoTrainingSettings
) -> dict[str, LogisticModel]:
    """Train one model per view. Pseudo-labels are reselected every round, so early errors can be corrected."""
    labels = examples["label"].to_numpy()
    labelled_features = {
        view: _features(examples[view], view) for view in _VIEW_DIMENSIONS
    }
    models = {
        view: fit_logistic(labelled_features[view], labels, _L2_PENALTY)
        for view in _VIEW_DIMENSIONS
    }
    for round_idx in range(settings.rounds if len(labels) else 0):
        quotas = np.ceil(
            (round_idx + 1)
            * settings.taught_per_round
            * np.bincount(labels, minlength=2)
            / len(labels)
        )
        for view, (features, pseudo_labels) in select_pseudo_labels(
            unlabelled, models, quotas, settings.confidence
        ).items():
            weights = np.append(
                np.ones(len(labels)),
                np.full(len(pseudo_labels), settings.taught_weight),
            )
            features = np.vstack([labelled_features[view], features])
            targets = np.append(labels, pseudo_labels)
            models[view] = fit_logistic(features, targets, _L2_PENALTY, weights)
    return models


def select_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, LogisticModel],
    quotas: Sequence[float],
    confidence: float,
) -> dict[str, Examples]:
    """Return each view's features and pseudo-labels for the documents the other view predicts most confidently."""
    schema = "pupil string, label int, certainty double, doc_id long, features binary"
    select_candidates = partial(
        _select_confident_candidates,
        dict(models),
        [int(quota) for quota in quotas],
        np.log(confidence / (1 - confidence)),
    )
    candidates = stage_and_clean_shuffle(
        map_partitions(unlabelled, select_candidates, schema)
    )
    order = [F.desc("certainty"), F.asc_nulls_last("doc_id"), "features"]
    n_rows = candidates.count()
    top_candidates = [
        top_n_rows(
            candidates.filter((F.col("pupil") == view) & (F.col("label") == label)),
            order,
            int(quota),
            n_rows,
        )
        for view in _VIEW_DIMENSIONS
        for label, quota in enumerate(quotas)
    ]
    selected = reduce(DataFrame.union, top_candidates).toArrow()
    by_view = {
        view: selected.filter(selected["pupil"].to_numpy() == view)
        for view in _VIEW_DIMENSIONS
    }
    return {
        view: (_features(rows["features"], view), rows["label"].to_numpy())
        for view, rows in by_view.items()
    }


def _extract_features(chunk: pa.RecordBatch) -> Columns:
    views = content_view(tokenize_whitespace(chunk["text"])), metadata_view(
        chunk["text"], chunk["fields"]
    )
    return chunk["doc_id"], *(
        to_binary_array(view.ravel(), np.arange(len(view) + 1) * view.shape[1])
        for view in views
    )


def _features(column: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return to_byte_buffer(column)[0].reshape(-1, _VIEW_DIMENSIONS[view]) / np.float32(
        255
    )


def _select_confident_candidates(
    models: dict[str, LogisticModel],
    quotas: list[int],
    least_logit: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield a partition's most confident documents per student view and label, capped at the global top-N quota."""
    order = [
        ("certainty", "descending"),
        ("doc_id", "ascending"),
        ("features", "ascending"),
    ]
    top_candidates: dict[tuple[str, int], pa.RecordBatch] = {}
    for batch in batches:
        for teacher, student in _OTHER_VIEW.items():
            logits = models[teacher].logits(_features(batch[teacher], teacher)).round(9)
            for label, margin in enumerate((-logits, logits)):
                candidates = pa.record_batch(
                    {
                        "certainty": margin,
                        "doc_id": batch["doc_id"],
                        "features": batch[student],
                    }
                )
                previous = top_candidates.get((student, label), candidates[:0])
                candidates = pa.concat_batches(
                    [previous, candidates.filter(margin >= least_logit)]
                )
                top_candidates[student, label] = candidates.sort_by(order)[
                    : quotas[label]
                ]
    for (student, label), candidates in top_candidates.items():
        yield [student] * len(candidates), [label] * len(
            candidates
        ), *candidates.columns


def _calibrate(
    models: dict[str, LogisticModel], examples: pa.Table
) -> tuple[dict[str, LogisticModel], LogisticModel]:
    """Calibrate each model on held-out examples (Platt, 1999) and fit a model that blends the calibrated logits."""
    labels = examples["label"].to_numpy()
    calibrated = {}
    logits = []
    for view, model in models.items():
        features = _features(examples[view], view)
        scale = fit_logistic(
            model.logits(features)[:, None],
            labels,
            1,
            prior=LogisticModel(np.ones(1), 0),
        )
        calibrated[view] = LogisticModel(
            model.weights * scale.weights[0], model.bias * scale.weights[0] + scale.bias
        )
        logits.append(calibrated[view].logits(features))
    return calibrated, fit_logistic(
        np.column_stack(logits), labels, 1, prior=LogisticModel(np.full(2, 0.5), 0)
    )


def _score_batches(
    models: dict[str, LogisticModel],
    blend: LogisticModel,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        logits = np.column_stack(
            [
                model.logits(_features(batch[view], view))
                for view, model in models.items()
            ]
        )
        scores = blend.probabilities(logits).round(9)
        yield batch["doc_id"], scores, (scores >= 0.5).astype(np.int32), *sigmoid(
            logits
        ).round(9).T
