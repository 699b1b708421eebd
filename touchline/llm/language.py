"""Language identification that allows for several languages in one document.

A text is a sequence of short spans, each drawn from one language, and a span's likelihood is that
of its byte n-grams. Expectation-maximisation estimates the proportions, and a further language is
admitted only if it raises the likelihood by more than a penalty. See Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.llm.rows import column, text_of, with_fields
from touchline.llm.workers import batch_function, prepare_workers, slices

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_ORDERS = (2, 3, 4)
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_POOLED_SHARE = 0.1
_LANGUAGES_PER_FLUSH = 32

_SPAN_BYTES = 32
_BYTES_AT_ONCE = 1 << 18
_ITERATIONS = 12
_LEAST_LIKELIHOOD = 1e-9
# A further language must gain this much log-likelihood, plus half the log of the number of spans.
_PENALTY = 4.0

_GAP = b" " * (max(_ORDERS) - 1)
_LETTERS_ONLY = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
_SHARE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_RESULT = pa.struct(
    {
        "lang_pred": pa.string(),
        "lang_score": pa.float64(),
        "lang_shares": pa.list_(_SHARE),
    }
)
_RESULT_TYPE = """struct<lang_pred: string, lang_score: double,
    lang_shares: array<struct<lang: string, share: double>>>"""


@dataclass(frozen=True)
class LanguageModel:
    """For each of the ``languages``, a row with the log-probability of every n-gram bucket."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    def identify_all(self, texts: pa.Array) -> pa.Array:
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        lettered = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and len(lettered):
            shares, scores = self._infer(texts.take(lettered))
            for at, mix, score in zip(lettered, shares.T.tolist(), scores, strict=True):
                present = [
                    pair for pair in zip(self.languages, mix, strict=True) if pair[1]
                ]
                present.sort(key=lambda pair: -pair[1])
                results[at] = present[0][0], score, present
        return pa.array(results, _RESULT)

    def _infer(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, lengths = _words(texts)
        counts = -(-lengths // _SPAN_BYTES)
        sizes = np.full(counts.sum(), _SPAN_BYTES)
        sizes[counts.cumsum() - 1] -= counts * _SPAN_BYTES - lengths
        logs = np.hstack(list(self._span_logs(data, sizes)))
        spans = Spans(_relative(logs[:-1]) + _LEAST_LIKELIHOOD, counts)
        shares = spans.select_languages()

        main = shares.argmax(axis=0)
        documents = np.arange(len(counts))
        in_main = spans.responsibilities(shares)[
            main.repeat(counts), np.arange(len(sizes))
        ]
        rivals = _relative(spans.totals(logs * in_main))
        certainty = rivals[main, documents] / rivals.sum(axis=0)
        return shares, np.minimum(shares[main, documents] * certainty, 1)

    def _span_logs(self, data: bytes, sizes: np.ndarray) -> Iterator[np.ndarray]:
        """Log-likelihoods of runs of spans: a row per language, and a last one for random bytes."""
        start, at_once = 0, _BYTES_AT_ONCE // _SPAN_BYTES
        for some in np.split(sizes, range(at_once, len(sizes), at_once)):
            buckets, starts = (
                _ngram_buckets(data, start, some.sum()),
                some.cumsum() - some,
            )
            per_byte = (row.take(buckets).sum(axis=0) for row in self.log_probabilities)
            learned = (np.add.reduceat(logs, starts) for logs in per_byte)
            # Dividing counts a byte once, not once for each n-gram that it is in.
            yield np.array([*learned, -log(_BUCKETS) * len(_ORDERS) * some]) / sum(
                _ORDERS
            )
            start += some.sum()


@dataclass(frozen=True)
class Spans:
    """Likelihoods by language and span for several documents, with each one's number of spans."""

    likelihoods: np.ndarray
    counts: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.counts.cumsum() - self.counts, axis=-1)

    def responsibilities(self, shares: np.ndarray) -> np.ndarray:
        joint = self._joint(shares)
        return joint / joint.sum(axis=0)

    def fit(self, is_allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each document's proportions of the languages allowed for it, and its log-likelihood."""
        shares = is_allowed / is_allowed.sum(axis=0)
        for _ in range(_ITERATIONS if (shares % 1).any() else 0):
            shares = self.totals(self.responsibilities(shares)) / self.counts
        return shares, self.totals(np.log(self._joint(shares).sum(axis=0)))

    def select_languages(self) -> np.ndarray:
        """Proportions under the set of languages with the best penalised likelihood.

        Sets grow in the order of an unrestricted fit, for as long as that fit leaves room to gain.
        """
        free, attainable = self.fit(
            np.ones((len(self.likelihoods), len(self.counts)), bool)
        )
        places = np.argsort(-free, axis=0, kind="stable").argsort(axis=0)
        penalty = _PENALTY + np.log(self.counts) / 2
        chosen, best = self.fit(places == 0)
        for extra in range(1, len(self.likelihoods)):
            may_gain = attainable - extra * penalty > best
            if not may_gain.any():
                break
            some = Spans(
                self.likelihoods[:, may_gain.repeat(self.counts)], self.counts[may_gain]
            )
            shares, likelihood = some.fit(places[:, may_gain] <= extra)
            penalised = likelihood - extra * penalty[may_gain]
            chosen[:, may_gain] = np.where(
                penalised > best[may_gain], shares, chosen[:, may_gain]
            )
            best[may_gain] = np.maximum(penalised, best[may_gain])
        return chosen

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * shares.repeat(self.counts, axis=1)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_shares``, replacing columns of these names.

    The shares list the languages found, largest first, and ties go to the first name. The score is
    the main language's share times the probability that this part is neither in another language
    nor in none that was learned. A null text, one without a letter, and any text under a model
    without languages is 'und' with score 0. Whole texts are read, rows are independent, repeats
    stay, and nothing is shuffled.
    """
    return with_fields(
        docs, batch_function(model.identify_all, _RESULT_TYPE)(text_of(text_column))
    )


def fit_languages(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Count the n-grams of all documents that have a language and a letter.

    The model takes half a megabyte per language, whatever the size of the corpus. More than
    ``max_languages`` distinct labels raise ``ValueError``.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.select(
        column(language_column).cast("string").alias("lang"),
        text_of(text_column).alias("text"),
    ).where("lang IS NOT NULL")
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"{language_column} has more than {max_languages} distinct values"
        )
    found = (
        labelled.where(col("text").rlike(r"\p{L}"))
        .mapInArrow(_count_ngrams, "lang string, bucket bigint, times bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    languages = found["lang"].unique().sort()
    counts = np.zeros((len(languages), _BUCKETS))
    rows = pc.index_in(found["lang"], languages).to_numpy()
    counts[rows, found["bucket"].to_numpy()] = found["times"].to_numpy()
    # Mixing in the pooled counts makes an unseen n-gram equally likely in every language.
    pooled = (counts.sum(axis=0) + 1) / (counts.sum() + _BUCKETS)
    own = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (1 - _POOLED_SHARE) * own + _POOLED_SHARE * pooled
    return LanguageModel(languages.to_pylist(), np.log(smoothed).astype(np.float32))


def _words(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The lower-case words of the texts, between gaps that no n-gram spans, and their lengths."""
    spaced = (
        text.lower().encode().translate(_LETTERS_ONLY) for text in texts.to_pylist()
    )
    words = [b" ".join(text.split()) + _GAP for text in spaced]
    return b"".join([_GAP, *words]), np.array([len(text) for text in words])


def _ngram_buckets(data: bytes, start: int, length: int) -> np.ndarray:
    """Per order, the bucket of the n-gram that ends at each byte of a stretch of ``_words``."""
    last_four = np.ndarray(len(data) - len(_GAP), ">u4", data, strides=1)[
        start : start + length
    ]
    masks = np.array([[256**order - 1] for order in _ORDERS], np.uint32)
    hashes = (last_four.astype(np.uint32) & masks) * _GOLDEN_RATIO
    return (hashes >> (32 - _BUCKET_BITS)).astype(np.intp)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            language, times = totals.popitem()
            seen = np.flatnonzero(times)
            names = pa.repeat(language, len(seen))
            yield pa.record_batch({"lang": names, "bucket": seen, "times": times[seen]})

    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for texts in slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                data, lengths = _words(texts)
                for start in range(0, lengths.sum(), _BYTES_AT_ONCE):
                    buckets = _ngram_buckets(data, start, _BYTES_AT_ONCE)
                    totals[language] += np.bincount(buckets.ravel(), minlength=_BUCKETS)
            if len(totals) > _LANGUAGES_PER_FLUSH:
                yield from flush()
    yield from flush()


def _relative(logs: np.ndarray) -> np.ndarray:
    return np.exp(logs - logs.max(axis=0))
