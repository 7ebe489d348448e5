"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent letter n-grams of a language or a document. Each document is
assigned the language with the smallest out-of-place distance. All counts cover the full text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.batches import (
    iter_chunks,
    apply_text_udf,
    select_id_and_text,
    map_batches,
    map_chunks,
)
from logtally.llm.kernels.arrays import run_offsets
from logtally.llm.kernels.ngrams import count_ngrams
from logtally.operators.sequences import top_n_per_group
from logtally.sources.scratch import workspace

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 2000
DOCUMENT_PROFILE_SIZE = 300
# More distinct labels than this are unlikely to be languages; the limit keeps the profiles small.
MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` n-grams per language, in descending order of frequency."""

    grams: dict[str, pa.Array]
    size: int

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's nearest language and its score, 1 - distance / maximum distance."""
        ngram_counts = count_ngrams(texts, np.arange(len(texts)))
        rows, grams, ranks = ngram_counts.most_frequent(
            min(DOCUMENT_PROFILE_SIZE, self.size)
        )
        runs = run_offsets(rows)
        scored_rows = rows[runs[:-1]]
        encoded = pa.array(grams).dictionary_encode()
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.full(len(texts), -1.0)
        for language, profile in sorted(self.grams.items()):
            # N-grams missing from the language profile get the maximum penalty.
            lang_ranks = (
                pc.index_in(encoded.dictionary, profile)
                .fill_null(2 * self.size)
                .to_numpy()
            )
            distances = np.minimum(
                np.abs(lang_ranks[encoded.indices.to_numpy()] - ranks), self.size
            )
            lang_scores = 1 - np.add.reduceat(distances, runs[:-1]) / (
                np.diff(runs) * self.size
            )
            is_better = lang_scores > scores[scored_rows]
            languages[scored_rows[is_better]], scores[scored_rows[is_better]] = (
                language,
                lang_scores[is_better],
            )
        return languages, scores.clip(0, 1)


def fit_profiles(
    training_df: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> LanguageProfiles:
    """Fit an n-gram profile per ``lang`` from ``text``, ignoring rows where either is null."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            counts = pa.Table.from_batches(
                map(_count_by_language, iter_chunks([batch]))
            )
            sums = counts.group_by(["lang", "gram"], use_threads=False).aggregate(
                [("n", "sum")]
            )
            yield from sums.select(["lang", "gram", "n_sum"]).to_batches()

    examples = training_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    counts = map_batches(
        examples, count_partition, "lang string, gram bigint, n_sum bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n_sum").alias("n"))
    ranked = top_n_per_group(totals, ["lang"], [F.desc("n"), "gram"], size)
    sorted_grams = F.sort_array(F.collect_list(F.struct("position", "gram")))["gram"]
    with workspace() as store:
        profiles = store(
            ranked.groupBy("lang").agg(sorted_grams.alias("grams")), "profiles"
        )
        if (num_languages := profiles.count()) > MAX_LANGUAGES:
            raise ValueError(
                f"lang has {num_languages} values; at most {MAX_LANGUAGES} are supported"
            )
        grams = {
            lang: pa.array(grams, pa.int64()) for lang, grams in profiles.collect()
        }
    return LanguageProfiles(grams, size)


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] per row, based only on ``text``.

    Null texts and texts without letters get ``und`` and 0, as do all texts if there are no
    profiles. Ties go to the language that sorts first by name. Other columns are ignored,
    duplicate rows produce duplicate results, and rows with a null ``doc_id`` are dropped.
    """

    def identify_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        languages, scores = profiles.identify(chunk["text"])
        return pa.record_batch(
            {"doc_id": chunk["doc_id"], "lang_pred": languages, "score": scores}
        )

    schema = "doc_id bigint, lang_pred string, score double"
    return map_chunks(select_id_and_text(documents), identify_chunk, schema)


def filter_by_language_score(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = 0.4
) -> DataFrame:
    """Drop documents that are ``und`` or score below ``min_score``, preserving all columns."""

    def is_identified(texts: pa.Array) -> np.ndarray:
        languages, scores = profiles.identify(texts)
        return (languages != UNDETERMINED) & (scores >= min_score)

    return documents.filter(
        apply_text_udf(documents.sparkSession, is_identified, pa.bool_())
    )


def _count_by_language(chunk: pa.RecordBatch) -> pa.RecordBatch:
    labels = chunk["lang"].dictionary_encode()
    ngram_counts = count_ngrams(
        chunk["text"], labels.indices.to_numpy().astype(np.int64)
    )
    languages = labels.dictionary.take(ngram_counts.groups)
    return pa.record_batch(
        {"lang": languages, "gram": ngram_counts.grams, "n": ngram_counts.counts}
    )
