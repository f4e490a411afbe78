"""License text detection by diagonal voting.

Hashed word trigrams from the corpus are joined to their positions in the templates. Each match votes for a
diagonal (document position minus template position): an exact copy puts all its votes on one diagonal, and each
inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are merged into bands, and
bands with enough votes are verified word by word. Each match carries a few words of context for verification, so
the full documents are never shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.errors import InputError
from tillroll.llm.arrays import to_list_array, counts_to_offsets
from tillroll.llm.corpus import select_id_and_text
from tillroll.llm.license_templates import BASE_PHRASES, TEMPLATES, Template
from tillroll.llm.tasks import Columns, map_partitions, map_texts
from tillroll.llm.words import tokenize_alphanumeric

GRAM_WORDS = 3
# Maximum number of words that a single edit to a license notice may insert or delete.
MAX_DRIFT = 6
# Broadcast threshold for template n-grams; the full texts of all common licenses fit within it.
MAX_BROADCAST_GRAMS = 1_000_000

_TEXT_KEYS = ["doc_id", "text_key"]
_SPAN_SCHEMA = "doc_id long, text_key long, template int, label string, first_word long, n_words long, score double"


def find_license_spans(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return one row per verified template match, with the text identified by ``doc_id`` and its hash ``text_key``.

    Each row has the ``template`` index, its ``label``, ``first_word`` (zero-based), ``n_words`` and ``score``, the
    fraction of the template's words found in order. Matching ignores ASCII case and punctuation.
    Overlapping copies are reported separately, and duplicate input rows are reported once.
    """
    words = tokenize_alphanumeric(
        pa.array([template.text for template in templates], pa.string())
    )
    if (words.counts < GRAM_WORDS).any():
        raise InputError(f"A template needs at least {GRAM_WORDS} words.")
    gram_starts, hashes = words.windows(GRAM_WORDS)
    template_ids = words.rows[gram_starts]
    # A missing word costs a span up to one vote per n-gram that contains it.
    max_missing = np.floor(
        words.counts
        * (1 + 1e-9 - np.array([template.min_score for template in templates]))
    )
    min_votes = np.maximum(
        words.window_counts(GRAM_WORDS) - GRAM_WORDS * max_missing, 1
    )
    columns = {
        "gram": hashes.view(np.int64),
        "template": template_ids,
        "place": gram_starts - words.offsets[template_ids],
        "needed": min_votes[template_ids],
        "drift": np.where(max_missing > 0, MAX_DRIFT, 0)[template_ids],
    }
    template_grams = documents.sparkSession.createDataFrame(pa.table(columns))

    schema = (
        "doc_id long, text_key long, text binary, starts array<int>, grams array<long>"
    )
    grams = map_texts(_keyed(documents), _rolling_grams, schema).selectExpr(
        "*", "posexplode(grams) AS (word, gram)"
    )
    context_end = (
        f"coalesce(get(starts, word + {GRAM_WORDS + MAX_DRIFT}), length(text))"
    )
    context = (
        f"substring(text, starts[word] + 1, {context_end} - starts[word]) AS context"
    )
    grams = grams.selectExpr(*_TEXT_KEYS, "word", "gram", context)
    matches = grams.join(
        (
            F.broadcast(template_grams)
            if len(hashes) <= MAX_BROADCAST_GRAMS
            else template_grams
        ),
        "gram",
    )
    votes = matches.selectExpr(
        "*", "word - place AS diagonal", "struct(word, place, context) AS vote"
    )

    group_keys = [*_TEXT_KEYS, "template", "needed", "drift"]
    diagonals = votes.groupBy(*group_keys, "diagonal").agg(
        F.collect_set("vote").alias("votes")
    )
    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    starts_band = F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift"), F.lit(True)
    )
    banded = diagonals.withColumn("starts_band", starts_band).withColumn(
        "band", F.count_if("starts_band").over(window)
    )
    bands = banded.groupBy(*group_keys, "band").agg(
        F.flatten(F.collect_list("votes")).alias("votes")
    )
    candidates = bands.filter("size(votes) >= needed").select(
        *_TEXT_KEYS, "template", "votes"
    )
    return map_partitions(
        candidates, partial(_verify_batches, tuple(templates)), _SPAN_SCHEMA
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    base: Sequence[Template] = BASE_PHRASES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and a summary of the ``find_license_spans`` matches for each input row.

    ``n_base`` counts matches of the ``base`` phrases, ``first_word`` and ``last_word`` are their minimum and maximum
    start positions (null if none), and ``base_labels`` lists their labels. ``labels`` and the maximum ``score`` cover
    all templates. Labels are distinct, sorted and comma-separated. With no match they are empty and the score is 0.

    Null text is treated as empty. Null and duplicate ids are preserved, and each row gets the result for its own
    text. Other columns are ignored, and empty input produces empty output.
    """
    is_base = F.col("template") < len(set(base))
    base_start = F.when(is_base, F.col("first_word"))
    summaries = (
        find_license_spans(documents, list(dict.fromkeys([*base, *templates])))
        .groupBy(F.struct(*_TEXT_KEYS).alias("key"))
        .agg(
            F.count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            F.array_join(
                F.sort_array(F.collect_set(F.when(is_base, F.col("label")))), ","
            ).alias("base_labels"),
            F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
            F.max("score").alias("score"),
        )
    )
    counts = map_texts(
        _keyed(documents), _word_counts, "doc_id long, text_key long, n_words long"
    )
    joined = (
        counts.withColumn("key", F.struct(*_TEXT_KEYS))
        .join(summaries, "key", "left")
        .drop("key", "text_key")
    )
    return joined.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def lcs_length(template: Sequence[bytes], span: Sequence[bytes]) -> int:
    """Return the longest common subsequence length, using bit-parallel dynamic programming."""
    match_masks: dict[bytes, int] = {}
    for position, word in enumerate(template):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(template)) - 1
    for word in span:
        matched = row & match_masks.get(word, 0)
        row = (row + matched | row - matched) & full_mask
    return len(template) - row.bit_count()


def _keyed(documents: DataFrame) -> DataFrame:
    return select_id_and_text(documents).withColumn("text_key", F.xxhash64("text"))


def _word_counts(chunk: pa.RecordBatch) -> Columns:
    return (
        chunk["doc_id"],
        chunk["text_key"],
        tokenize_alphanumeric(chunk["text"]).counts,
    )


def _rolling_grams(chunk: pa.RecordBatch) -> Columns:
    words = tokenize_alphanumeric(chunk["text"])
    starts = to_list_array(
        words.offsets, (words.starts - words.text_starts[words.rows]).astype(np.int32)
    )
    grams = to_list_array(
        counts_to_offsets(words.window_counts(GRAM_WORDS)),
        words.windows(GRAM_WORDS)[1].view(np.int64),
    )
    return chunk["doc_id"], chunk["text_key"], chunk["text"], starts, grams


def _word_lists(texts: pa.Array) -> list[list[bytes]]:
    words = tokenize_alphanumeric(texts)
    return [
        words.data[start:stop].tobytes().split()
        for start, stop in pairwise(words.text_starts)
    ]


def _verify_batches(
    templates: Sequence[Template], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    template_words = _word_lists(
        pa.array([template.text for template in templates], pa.string())
    )
    for batch in batches:
        contexts = iter(_word_lists(batch["votes"].flatten().field("context")))
        spans = []
        for band in batch.to_pylist():
            index, doc_words = band["template"], {}
            for vote in band["votes"]:
                doc_words.update(enumerate(next(contexts), vote["word"]))
            for *span, score in _verify_band(
                template_words[index], doc_words, band["votes"]
            ):
                if score >= templates[index].min_score:
                    spans.append(
                        (
                            band["doc_id"],
                            band["text_key"],
                            index,
                            templates[index].label,
                            *span,
                            score,
                        )
                    )
        if spans:
            yield list(zip(*spans))


def _verify_band(
    template: list[bytes], doc_words: dict[int, bytes], votes: list[dict]
) -> list[tuple[int, int, float]]:
    """Return (start, length, score) for each exact match in a band, or else for the whole band as one fuzzy match."""
    diagonals = sorted({vote["word"] - vote["place"] for vote in votes})
    if matches := [
        pos
        for pos in diagonals
        if all(doc_words.get(pos + i) == word for i, word in enumerate(template))
    ]:
        return [(pos, len(template), 1.0) for pos in matches]
    start = min(doc_words)
    end = min(max(doc_words) + 1, diagonals[-1] + len(template))
    n_matched = lcs_length(template, [doc_words.get(pos) for pos in range(start, end)])
    return [(start, end - start, n_matched / max(len(template), end - start))]
