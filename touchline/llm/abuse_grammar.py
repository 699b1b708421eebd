"""Grammar for abusive clauses, composed of five weighted finite-state transducers over word classes.

The first two select the clause head, either an insult or a threat. The other three tag the head
with context features: ``@insult`` may become ``@insult+aimed+negated``. Weights are log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator

from touchline.llm.transducers import Arc, ArcTable, Transducer

HEAD_MARKER = "@"

# Prior log-odds that a lexicon word is abusive, followed by the context adjustments.
BASE_INSULT_WEIGHT = -2.5
BASE_THREAT_WEIGHT = -2.0
_TARGETED_WEIGHT = 4.5
_NEGATION_WEIGHT = -10.0
_REPORTED_SPEECH_WEIGHT = -9.0

_NEGATION_SCOPE = 2

# Common insults and violent verbs in English, German, French and Spanish.
INSULTS = """
    idiot idiots moron morons imbecile fool fools loser losers jerk bastard asshole bitch scum
    trash garbage vermin clown stupid dumb pathetic worthless useless disgusting ugly
    dummkopf trottel arschloch abschaum crétin connard abruti imbécile idiota imbécil estúpido
""".split()
VIOLENT_VERBS = """
    kill murder shoot stab strangle hurt beat punch slap torture lynch destroy
    töten umbringen erschießen tuer frapper égorger matar golpear apuñalar
""".split()

# Function words for the same languages, by class. "link" words may appear anywhere in a pattern.
FUNCTION_WORDS = {
    "target": """you you're your yourself he he's him she she's her they they're them people
        dich euch bist tu toi vous eres usted""".split(),
    "intent": "will shall i'll we'll gonna going want should werde vais voy".split(),
    "negator": """not never no nobody isn't aren't wasn't weren't don't doesn't didn't won't
        wouldn't shouldn't can't cannot nicht kein keine nie pas jamais nunca""".split(),
    "reporter": """said says wrote writes called calling told claimed reported quoted shouted
        threatened sagte schrieb nannte dit écrit dijo escribió llamó""".split(),
    "quote": ['"'],
    "link": """a an the is are was were be to of all such so just really very total totally
        complete absolute little bunch ein eine un une una es êtes""".split(),
}

_ALPHABET = ("insult", "harm", "word", *FUNCTION_WORDS)


def build_clause_grammar() -> ArcTable:
    """Build a grammar that accepts clauses with exactly one head and weights the head by context."""
    composed = (
        Transducer(False, _insult_arcs)
        .then(Transducer("willing", _threat_arcs, lambda state: state == "headed"))
        .then(Transducer("nobody", _target_arcs, lambda state: state != "promised"))
        .then(Transducer(0, _negation_arcs))
        .then(Transducer("own", _reported_speech_arcs))
    )
    return ArcTable(composed, _ALPHABET)


def _insult_arcs(has_head: bool, symbol: str) -> Iterator[Arc]:
    """Tag at most one word as an insult head."""
    if symbol != "insult":
        yield Arc(has_head, symbol)
    elif not has_head:
        yield Arc(True, f"{HEAD_MARKER}insult")


def _threat_arcs(state: str, symbol: str) -> Iterator[Arc]:
    """Tag a violent verb as a threat head if it is imperative or follows an intent word."""
    if symbol == "harm":
        if state == "willing":
            yield Arc("headed", f"{HEAD_MARKER}threat")
    elif state == "headed" or symbol.startswith(HEAD_MARKER):
        yield Arc("headed", symbol)
    elif symbol in ("link", "negator", "quote"):
        yield Arc(state, symbol)
    else:
        yield Arc("willing" if symbol == "intent" else "idle", symbol)


def _target_arcs(state: str, symbol: str) -> Iterator[Arc]:
    """Tag a head as targeted if a target word follows it or, for an insult, comes just before it."""
    if symbol.startswith(HEAD_MARKER):
        is_targeted_insult = state == "somebody" and symbol == f"{HEAD_MARKER}insult"
        yield Arc(
            "nobody" if is_targeted_insult else "promised",
            f"{symbol}+aimed",
            _TARGETED_WEIGHT,
        )
        yield Arc("nobody", symbol)
    elif symbol == "target":
        yield Arc("somebody", symbol)
    elif symbol in ("link", "negator"):
        yield Arc(state, symbol)
    elif state != "promised":
        yield Arc("nobody", symbol)


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Tag a head as negated if it is within a negator's scope.

    The scope spans function words and one other word, as in "don't think you're".
    """
    if symbol == "negator":
        yield Arc(_NEGATION_SCOPE, symbol)
    elif symbol.startswith(HEAD_MARKER) and reach:
        yield Arc(0, f"{symbol}+negated", _NEGATION_WEIGHT)
    else:
        yield Arc(max(reach - (symbol == "word"), 0), symbol)


def _reported_speech_arcs(voice: str, symbol: str) -> Iterator[Arc]:
    """Tag a head as reported speech if it is quoted or follows a reporting verb."""
    if symbol.startswith(HEAD_MARKER) and voice != "own":
        yield Arc(voice, f"{symbol}+reported", _REPORTED_SPEECH_WEIGHT)
    elif symbol == "quote":
        yield Arc("own" if voice == "quoted" else "quoted", symbol)
    else:
        yield Arc(
            "indirect" if symbol == "reporter" and voice == "own" else voice, symbol
        )
