"""Grammar for toxic clauses: (insult or threat), composed with target, negation and reported speech.

The first transducer selects one word as the clause head and replaces it with a head tag. Downstream transducers
use that tag to emit weighted features based on the surrounding words.
"""

from collections.abc import Iterator
from functools import reduce

from wardlens.llm.transducers import Arc, Transducer, compose, compile_transducer, union

INSULT, VIOLENCE, INTENT, TARGET, NEGATOR, REPORTER, QUOTE, OTHER = ALPHABET = (
    "insult",
    "violence",
    "intent",
    "target",
    "negator",
    "reporter",
    "quote",
    "other",
)
HEADS = INSULT_HEAD, THREAT_HEAD = "insult!", "threat!"

# English seed lexicon for each word class; a trailing * matches any suffix. More insults are learned from labels.
WORD_CLASSES = {
    INSULT: "asshole* bastard* bitch* clown clowns cretin* dumb dumbass* fool fools idiot* imbecile* jerk jerks loser* "
    "moron* pathetic scum scumbag* stupid vermin worthless",
    VIOLENCE: "beat burn choke destroy die hang hurt kill murder punch shoot stab strangle torture",
    INTENT: "deserve deserves going gonna hope shall should wanna want will",
    TARGET: "he her him she them they u you your yourself yourselves",
    NEGATOR: "cannot hardly neither never no nobody nor not",
    REPORTER: "according accused alleged called claimed claims quoted reported said says shouted told writes wrote",
    QUOTE: '"',
}

# Feature weights before fitting. A clause's weights sum to the log of its contribution to the toxicity hazard.
PRIOR_WEIGHTS = {
    "insult": 0.8,
    "threat": 1.0,
    "insult without target": -1.2,
    "threat without target": -4.5,
    "negated": -3.0,
    "reported": -2.5,
}

# Maximum distance, in words, at which an intent word, target or negator affects the head.
CONTEXT_WINDOW = 4


def build_clause_grammar() -> Transducer:
    """Combine the five transducers and compile the result over ``ALPHABET``."""
    return compile_transducer(
        reduce(
            compose,
            [
                union(build_insult_transducer(), build_threat_transducer()),
                target(),
                build_negation_transducer(),
                build_reported_speech_transducer(),
            ],
        ),
        ALPHABET,
    )


def build_insult_transducer() -> Transducer:
    """Build a transducer that accepts clauses containing an insult and tags any one insult as the head."""

    def arcs(has_head: bool, symbol: str) -> Iterator[Arc]:
        yield Arc(has_head, symbol)
        if symbol == INSULT and not has_head:
            yield Arc(True, INSULT_HEAD, ("insult", "word {}"))

    return Transducer(False, arcs, lambda has_head: () if has_head else None)


def build_threat_transducer() -> Transducer:
    """Build a transducer that accepts clauses with a violent verb shortly after an intent word and tags the verb."""

    def arcs(state: int | str, symbol: str) -> Iterator[Arc]:
        if state == THREAT_HEAD:
            yield Arc(state, symbol)
            return
        yield Arc(_countdown(state, symbol == INTENT), symbol)
        if symbol == VIOLENCE and state:
            yield Arc(THREAT_HEAD, THREAT_HEAD, ("threat", "word {}"))

    return Transducer(0, arcs, lambda state: () if state == THREAT_HEAD else None)


def target() -> Transducer:
    """Build a transducer that flags a head with no target nearby. Its state is (untargeted head, remaining window)."""

    def arcs(state: tuple[str | None, int], symbol: str) -> Iterator[Arc]:
        pending_head, remaining = state
        if symbol in HEADS:
            yield Arc((None, 0) if remaining else (symbol, CONTEXT_WINDOW), symbol)
        elif pending_head:
            yield Arc(
                (
                    (None, 0)
                    if remaining and symbol == TARGET
                    else (pending_head, _countdown(remaining, False))
                ),
                symbol,
            )
        else:
            yield Arc((None, _countdown(remaining, symbol == TARGET)), symbol)

    untargeted_features = {
        None: (),
        INSULT_HEAD: ("insult without target",),
        THREAT_HEAD: ("threat without target",),
    }
    return Transducer((None, 0), arcs, lambda state: untargeted_features[state[0]])


def build_negation_transducer() -> Transducer:
    """Build a transducer that flags a head within the context window after a negator."""

    def arcs(remaining: int, symbol: str) -> Iterator[Arc]:
        yield Arc(
            _countdown(remaining, symbol == NEGATOR),
            symbol,
            ("negated",) if remaining and symbol in HEADS else (),
        )

    return Transducer(0, arcs, lambda _: ())


def build_reported_speech_transducer() -> Transducer:
    """Build a transducer that flags a head inside quotation marks or anywhere after a reporting verb."""

    def arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
        seen_reporter, in_quotes = state
        features = ("reported",) if symbol in HEADS and any(state) else ()
        yield Arc(
            (seen_reporter or symbol == REPORTER, in_quotes != (symbol == QUOTE)),
            symbol,
            features,
        )

    return Transducer((False, False), arcs, lambda _: ())


def _countdown(remaining: int, reset: bool) -> int:
    return CONTEXT_WINDOW if reset else max(remaining - 1, 0)
