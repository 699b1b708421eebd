"""Toxicity scores from the clauses that a weighted grammar matches, with a learned lexicon."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import islice
from math import exp, fsum, log, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, size, xxhash64
from xxhash import xxh3_64_intdigest

from touchline.functions.expressions import named
from touchline.llm import abuse_grammar as grammar
from touchline.llm.rows import column, text_of, with_fields
from touchline.llm.workers import batch_function, prepare_workers

MAX_EXAMPLES = 50_000
TOXIC_FROM = 0.5

_TOKENS = re.compile(r"""[^\W\d_]+(?:'[^\W\d_]+)?|\"""")
_CLAUSES = re.compile(r"""(?:[^.!?;\n"]++|"[^"\n]*+"|")++""")
_MATCH = pa.struct(
    {"word": pa.string(), "pattern": pa.string(), "probability": pa.float64()}
)
_RESULT = pa.struct({"toxicity": pa.float64(), "toxic_clauses": pa.list_(_MATCH)})
_RESULT_TYPE = """struct<toxicity: double,
    toxic_clauses: array<struct<word: string, pattern: string, probability: double>>>"""
_SIGHTING = pa.schema({"word": pa.string(), "example": pa.int64(), "times": pa.int64()})

# Insults inflect and form compounds, most of which no example shows. So an entry such as "idio-"
# stands for all words that begin so, wherever a stretch of text has two forms of it or more, and a
# mention per 250 words. What lies outside the stretch has no say, however long the text is.
_STEM_MARK = "-"
_STEM_LETTERS = 4
_LEAST_FORMS = 2
_WORDS_PER_MENTION = 250
_STRETCH_WORDS = 750

# Evidence for a new word is counted in toxic examples. One that repeats the word counts up to
# double, and less for each word already known to explain it; a clean example cancels four.
_FAMILY_WORDS = 5
_MAX_MENTIONS = 3
_ONCE_EXPLAINED = 0.8
_CLEAN_COST = 4
_LEAST_EVIDENCE = 2.0
_EVEN_ODDS_EVIDENCE = 2.75
_LOG_ODDS_RANGE = (-3.5, 3.0)


class ToxicityModel:
    """The clause grammar with a lexicon, to which ``insults`` adds words, stems or new weights."""

    def __init__(self, insults: Mapping[str, float] | None = None):
        self.insults = dict.fromkeys(grammar.INSULTS, grammar.BARE_INSULT) | dict(
            insults or {}
        )
        self._stems = frozenset(
            entry for entry in self.insults if entry.endswith(_STEM_MARK)
        )
        # Each such word also has a harmless reading, and the best path chooses between the two.
        heads = {
            word: [("insult", odds), ("link", 0.0)]
            for word, odds in self.insults.items()
        }
        heads |= dict.fromkeys(
            grammar.HARMS, [("harm", grammar.BARE_THREAT), ("word", 0.0)]
        )
        self._heads = frozenset(heads)
        self._readings = heads | {
            word: [(kind, 0.0)]
            for kind, words in grammar.FUNCTION_WORDS.items()
            for word in words
        }
        self._grammar = grammar.clause_grammar()

    def matches(self, text: str) -> Iterator[tuple[str, str, float]]:
        """Per clause with an insult or threat: its head word or stem, pattern and probability."""
        text = _folded(text)
        tokens = self._read_as_stems(_TOKENS.findall(text))
        if self._heads.isdisjoint(tokens):
            return
        unread = iter(tokens)
        for clause in _CLAUSES.findall(text):
            words = list(islice(unread, len(_TOKENS.findall(clause))))
            if self._heads.isdisjoint(words):
                continue
            readings = (self._readings.get(word, [("word", 0.0)]) for word in words)
            if path := self._grammar.best_path(readings):
                log_odds, outputs = path
                for word, output in zip(words, outputs, strict=True):
                    if output.startswith(grammar.HEAD):
                        yield word, output.removeprefix(grammar.HEAD), 1 / (
                            1 + exp(-log_odds)
                        )

    def score_all(self, texts: pa.Array) -> pa.Array:
        results = []
        for text in texts.to_pylist():
            matches = list(self.matches(text))
            strongest = {
                word: chance for word, _, chance in sorted(matches, key=lambda m: m[2])
            }
            results.append(
                (1.0 - prod(1 - chance for chance in strongest.values()), matches)
            )
        return pa.array(results, _RESULT)

    def _read_as_stems(self, words: Sequence[str]) -> list[str]:
        """The words of a text, each as its stem where that recurs and says more than the word."""
        suspects = (word for word in set(words) if _stem(word) in self._stems)
        read = list(words)
        for stem, places in _recurring_stems(words, suspects).items():
            for at in places:
                if self.insults[stem] > self.insults.get(words[at], -np.inf):
                    read[at] = stem
        return read


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and the ``toxic_clauses`` behind it, replacing such columns.

    The score is the chance that any matched clause is abusive, taking the strongest clause of each
    head word. A text without a match, as when it is null or empty, scores 0. Whole texts are read,
    rows are independent, repeats stay, and nothing is shuffled.
    """
    return with_fields(
        docs, batch_function(model.score_all, _RESULT_TYPE)(text_of(text_column))
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Learn which words and stems insult, in any language, from the documents in ``labels``.

    At most ``max_examples`` labelled ids are used, chosen by hash, and every word or stem with
    enough evidence in them is weighed. Null ids and labels are ignored, and an id with several
    labels is toxic if any says so. Without examples, the model has just the built-in lexicon.
    """
    prepare_workers(docs.sparkSession)
    examples = (
        labels.select(
            column(id_column).alias("id"), column(label_column).alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg(*named(is_toxic="bool_or(boolean(label))"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    sightings = (
        docs.select(column(id_column).alias("id"), text_of(text_column).alias("text"))
        .join(broadcast(examples), "id")
        .select("is_toxic", "text")
        .mapInArrow(_sightings, "word string, example bigint, times bigint")
    )
    words = sightings.groupBy("word").agg(
        *named(
            clean="sum(if(example IS NULL, times, 0))",
            toxic="collect_set(if(example IS NULL, NULL, struct(example, times)))",
        )
    )
    is_listed = col("word").isin(grammar.INSULTS)
    margin = size("toxic") - _CLEAN_COST * col("clean")
    candidates = words.where(is_listed | (margin >= _LEAST_EVIDENCE)).withColumn(
        "margin", margin
    )
    best_first = candidates.toArrow().sort_by(
        [("margin", "descending"), ("word", "ascending")]
    )
    return ToxicityModel(_weigh_words(best_first))


def _folded(text: str) -> str:
    return text.lower().replace("’", "'").replace("“", '"').replace("”", '"')


def _stem(word: str) -> str:
    return word[:_STEM_LETTERS] + _STEM_MARK


def _recurring_stems(
    words: Sequence[str], suspects: Iterable[str]
) -> dict[str, list[int]]:
    """The stems of the distinct ``suspects`` that recur, each with the places where it does."""
    forms = defaultdict(list)
    places = defaultdict(list)
    for word in suspects:
        forms[_stem(word)].append(word)
    stem_of = {
        word: stem
        for stem, found in forms.items()
        if len(found) >= _LEAST_FORMS
        for word in found
    }
    if not stem_of:
        return {}
    for at, word in enumerate(words):
        if word in stem_of:
            places[stem_of[word]].append(at)
    return {
        stem: dense
        for stem, found in places.items()
        if (dense := _dense_places(words, found))
    }


def _dense_places(words: Sequence[str], places: Sequence[int]) -> list[int]:
    """Those of a stem's places that lie in some stretch with enough mentions and forms of it."""
    enough = min(len(words), _STRETCH_WORDS) / _WORDS_PER_MENTION
    dense, last_seen, end, taken = [], {}, 0, 0
    for first, start in enumerate(places):
        known = end
        end = bisect_left(places, start + _STRETCH_WORDS, end)
        for at in places[known:end]:
            last_seen[words[at]] = at
        if end - first >= enough and len(last_seen) >= _LEAST_FORMS:
            dense += places[max(first, taken) : end]
            taken = end
        if last_seen[words[start]] == start:
            del last_seen[words[start]]
    return dense


def _sightings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's or stem's mentions per toxic example, and its clean examples per batch."""
    for batch in batches:
        rows, clean = [], Counter()
        for is_toxic, text in zip(
            *(values.to_pylist() for values in batch.columns), strict=True
        ):
            words = _TOKENS.findall(_folded(text))
            mentions = Counter(words)
            for stem, places in _recurring_stems(words, mentions).items():
                mentions[stem] = len({words[at] for at in places})
            if is_toxic:
                example = _family(words)
                rows += [
                    (word, example, min(n, _MAX_MENTIONS))
                    for word, n in mentions.items()
                ]
            else:
                clean.update(mentions.keys())
        rows += [(word, None, examples) for word, examples in clean.items()]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_SIGHTING)))


def _family(words: Sequence[str]) -> int:
    """The least hash of any few words in a row. Near copies mostly share it, and count as one."""
    starts = range(max(len(words) - _FAMILY_WORDS, 0) + 1)
    runs = (" ".join(words[start : start + _FAMILY_WORDS]).encode() for start in starts)
    return min(map(xxh3_64_intdigest, runs)) >> 1


def _weigh_words(candidates: pa.Table) -> dict[str, float]:
    """Log-odds of the built-in insults, and of the words that best explain the toxic examples.

    Words are taken greedily. Discounting the examples that are explained keeps out harmless rare
    words that merely stand beside an insult. Where a stem explains an example, its forms get no
    credit for it, so that one of them alone in a text is not held against it.
    """
    words = candidates["word"].to_pylist()
    clean = candidates["clean"].to_numpy()
    sightings = candidates["toxic"].combine_chunks()
    toxic = sightings.value_lengths().to_numpy()
    families, mentions = (field.to_numpy() for field in sightings.flatten().flatten())
    _, example_of, example_sizes = np.unique(
        families, return_inverse=True, return_counts=True
    )
    of_word = np.split(np.arange(len(families)), toxic.cumsum())
    of_example = np.split(example_of.argsort(), example_sizes.cumsum())
    numbers = {word: at for at, word in enumerate(words)}
    stem_of = np.repeat([numbers.get(_stem(word), -1) for word in words], toxic)
    worth = (1 + mentions) / 2
    purity = 1 - _CLEAN_COST * clean / np.maximum(toxic, 1)
    learned = {}

    def evidence_for(at: int) -> float:
        return fsum(worth[of_word[at]]) * purity[at]

    def take(at: int, ceiling: float) -> None:
        observed = log((toxic[at] + exp(grammar.BARE_INSULT)) / (clean[at] + 1))
        learned[words[at]] = float(np.clip(min(observed, ceiling), *_LOG_ODDS_RANGE))
        if learned[words[at]] > 0:
            for example in example_of[of_word[at]]:
                explained = of_example[example]
                worth[explained] *= np.where(
                    stem_of[explained] == at, 0, _ONCE_EXPLAINED
                )

    for at, word in enumerate(words):
        if word in grammar.INSULTS:
            take(at, np.inf)
    # Evidence only falls, so a word that leads the queue with its present evidence is the best.
    queue = [
        (-evidence_for(at), at) for at, word in enumerate(words) if word not in learned
    ]
    heapify(queue)
    while queue:
        queued, at = heappop(queue)
        if (evidence := evidence_for(at)) < _LEAST_EVIDENCE:
            continue
        if evidence < -queued:
            heappush(queue, (-evidence, at))
        else:
            take(at, evidence - _EVEN_ODDS_EVIDENCE)
    return learned
