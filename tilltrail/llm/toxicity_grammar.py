"""Pattern grammar for toxic clauses, composed from five weighted transducers over word classes.

Two transducers detect *attacks* (insults and threats), and three reweight them by context. For example, "you are an
idiot" scores higher than "idiot" alone, while "you are not an idiot", 'he wrote "idiot"' and "kill the process" score
at or near zero.
"""

from enum import IntEnum
from functools import cache, reduce

from tilltrail.llm.transducers import Arc, Transducer

Symbol = IntEnum(
    "Symbol",
    "WORD INSULT HARM INTENT TARGET NEGATION REPORT QUOTE PAUSE BREAK ATTACK",
    start=0,
)

# English seed words for each class. Insults in other languages are learned from labelled documents.
SEED_WORDS = {
    Symbol.INSULT: """bastard clown coward creep cretin degenerate disgusting dumb dumbass filth fool fools freak idiot
        idiotic idiots imbecile jerk liar loser losers moron moronic morons pathetic scum scumbag stupid trash ugly
        vermin worthless""",
    Symbol.HARM: "beat burn choke destroy hurt kill murder punch shoot slap stab strangle",
    Symbol.INTENT: "deserve deserves going gonna i'll shall should wanna want we'll will",
    Symbol.TARGET: "you you're your yours yourself yourselves",
    Symbol.NEGATION: "ain't aren't cannot can't don't hardly isn't never nobody not wasn't weren't won't wouldn't",
    Symbol.REPORT: "alleged called claimed claims quoted reported said says shouted told wrote",
    Symbol.QUOTE: '"',
    Symbol.PAUSE: ", :",
    Symbol.BREAK: ". ! ? ; but however",
}

THREAT_WEIGHT = 1.25
TARGETED_WEIGHT = 3.0
NEGATION_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.15

_INTENT_WINDOW = 4
_TARGET_WINDOW = 5
_OBJECT_WINDOW = 2
_NEGATION_WINDOW = 4


@cache
def clause_grammar() -> Transducer:
    """Build the transducer over word classes. A clause's score is the total weight of the arcs that emit ``ATTACK``."""
    rules = [
        (None, _insult_transition),
        (0, _threat_transition),
        ((0, 0), _target_transition),
        (0, _negation_transition),
        ((False, False), _reported_speech_transition),
    ]
    return reduce(
        Transducer.then,
        (
            Transducer.from_rule(start, transition, len(Symbol))
            for start, transition in rules
        ),
    )


def _insult_transition(_: None, symbol: int) -> Arc:
    """Tag each insult as an attack."""
    return None, Symbol.ATTACK if symbol == Symbol.INSULT else symbol, 1


def _threat_transition(intent: int, symbol: int) -> Arc:
    """Tag a harm word as an attack if it closely follows an intent word."""
    if symbol == Symbol.HARM and intent:
        return intent, Symbol.ATTACK, THREAT_WEIGHT
    return (
        _advance_trigger_window(intent, symbol, Symbol.INTENT, _INTENT_WINDOW),
        symbol,
        1,
    )


def _target_transition(state: tuple[int, int], symbol: int) -> Arc:
    """Boost the score when a second-person word appears shortly before or right after an attack."""
    target_window, object_window = state
    if symbol == Symbol.ATTACK:
        return (
            ((target_window, 0), symbol, TARGETED_WEIGHT)
            if target_window
            else ((0, _OBJECT_WINDOW), symbol, 1)
        )
    if symbol == Symbol.TARGET and object_window:
        return (_TARGET_WINDOW, 0), Symbol.ATTACK, TARGETED_WEIGHT
    return (
        (
            _advance_trigger_window(
                target_window, symbol, Symbol.TARGET, _TARGET_WINDOW
            ),
            max(object_window - 1, 0),
        ),
        symbol,
        1,
    )


def _negation_transition(negated: int, symbol: int) -> Arc:
    """Heavily downweight attacks that closely follow a negation."""
    if symbol == Symbol.ATTACK and negated:
        return negated, symbol, NEGATION_WEIGHT
    return (
        _advance_trigger_window(negated, symbol, Symbol.NEGATION, _NEGATION_WINDOW),
        symbol,
        1,
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    """Downweight attacks inside quotes or after a reporting verb, since they are attributed to someone else."""
    reported, quoted = state
    weight = (
        REPORTED_SPEECH_WEIGHT
        if symbol == Symbol.ATTACK and (reported or quoted)
        else 1
    )
    return (
        (reported or symbol == Symbol.REPORT, quoted != (symbol == Symbol.QUOTE)),
        symbol,
        weight,
    )


def _advance_trigger_window(
    words_left: int, symbol: int, trigger: Symbol, window_size: int
) -> int:
    """Return the number of words left in the window. The trigger restarts the window and a pause closes it."""
    if symbol == trigger:
        return window_size
    return 0 if symbol == Symbol.PAUSE else max(words_left - 1, 0)
