"""Grammar for detecting abusive clauses: a mapping of English words to symbols, and five transducers over them.

The first two transducers emit matches. The others reweight each match by context. An isolated insult has weight 1.
"""

from __future__ import annotations

import functools

from halfstar.llm.transducers import Arc, Transducer

N_SYMBOLS = 16
(
    WORD,
    FILLER,
    PERSON,
    INTENT,
    HARM,
    DOOM,
    ABUSE,
    NEGATOR,
    SAYING,
    QUOTE,
    PAUSE,
    STOP,
    LINE_END,
) = range(13)
INSULT, THREAT, ILL_WISH = range(13, N_SYMBOLS)
MATCH_NAMES = {INSULT: "insult", THREAT: "threat", ILL_WISH: "ill wish"}
CLAUSE_ENDS = (STOP, LINE_END)

# Lowercase words and punctuation for each symbol. Any other token maps to WORD.
TERMS_BY_SYMBOL = {
    ABUSE: """idiot idiots idiotic moron morons moronic imbecile imbeciles cretin cretins dimwit halfwit fool fools
        loser losers clown clowns jerk jerks creep creeps bastard bastards bitch bitches asshole assholes scum
        scumbag vermin filth trash stupid dumb brainless pathetic worthless disgusting vile""".split(),
    HARM: "kill murder hurt stab shoot strangle choke punch torture hang maim destroy".split(),
    DOOM: "die suffer rot bleed burn killed hanged shot".split(),
    INTENT: "will shall gonna going should must hope deserve deserves i'll we'll".split(),
    PERSON: "you your you're youre yourself yourselves u he he's him she she's her they they're them".split(),
    FILLER: """a an the to be am is are was were such so very really just all complete completely total totally
        utter absolute little go and""".split(),
    NEGATOR: "not no never nobody hardly cannot can't won't don't doesn't didn't isn't aren't wasn't ain't".split(),
    SAYING: "said says wrote writes called calls calling shouted yelled claimed claims posted quoted alleged".split(),
    QUOTE: ['"'],
    PAUSE: [",", ":"],
    STOP: [".", "!", "?", ";", "but", "however"],
    LINE_END: ["\n"],
}

_INSULT_ARCS = [
    Arc("calm", [ABUSE], "heated", INSULT),
    Arc("heated", [ABUSE], "heated", INSULT, 2),
    Arc(None, CLAUSE_ENDS, "calm"),
]
# A HARM word is a threat after an INTENT word or as a clause-initial imperative. Its weight is low without a target.
_THREAT_ARCS = [
    Arc("ready", [HARM], "plain", THREAT, 0.05),
    Arc("ready", [DOOM], "plain", ILL_WISH, 0.05),
    Arc("opening", [HARM], "plain", THREAT, 0.04),
    Arc(None, [INTENT], "ready"),
    Arc(None, [FILLER, NEGATOR], None),
    Arc("ready", [PERSON], None),
    Arc(None, [QUOTE, PAUSE, *CLAUSE_ENDS], "opening"),
    Arc(None, None, "plain"),
]
# The target precedes an ill wish, follows a threat, and can be on either side of an insult.
_TARGET_ARCS = [
    Arc("aimed", [INSULT], "aimed", weight=2),
    Arc("aimed", [ILL_WISH], "idle", weight=60),
    Arc("insulting", [PERSON], "aimed", weight=2),
    Arc("threatening", [PERSON], "aimed", weight=80),
    Arc(None, [PERSON], "aimed"),
    Arc(None, [INSULT], "insulting"),
    Arc(None, [THREAT], "threatening"),
    Arc(None, [FILLER, INTENT, NEGATOR], None),
    Arc(None, None, "idle"),
]
# Negation scope extends across one WORD token, as in "I don't think you are". A second negation cancels it.
_NEGATION_ARCS = [
    Arc("affirmed", [NEGATOR], "denied"),
    Arc("affirmed", None, None),
    Arc(None, MATCH_NAMES, None, weight=0.05),
    Arc("denied", [WORD], "fading"),
    Arc(None, [WORD, NEGATOR, PAUSE, *CLAUSE_ENDS], "affirmed"),
]
# A reporting verb applies to the rest of its clause. A quotation can span clauses, but not lines.
_REPORTED_SPEECH_ARCS = [
    Arc("quoted", [QUOTE, LINE_END], "own"),
    Arc("reported", CLAUSE_ENDS, "own"),
    Arc(None, [QUOTE], "quoted"),
    Arc("own", [SAYING], "reported"),
    Arc("own", None, None),
    Arc(None, MATCH_NAMES, None, weight=0.1),
]


def build_cascade() -> list[Transducer]:
    """Build the insult, threat, target, negation and reported-speech transducers. Each resets at a line end."""
    arcs_by_start_state = {
        "calm": _INSULT_ARCS,
        "opening": _THREAT_ARCS,
        "idle": _TARGET_ARCS,
        "affirmed": _NEGATION_ARCS,
        "own": _REPORTED_SPEECH_ARCS,
    }
    return [
        Transducer.from_arcs(N_SYMBOLS, start_state, arcs)
        for start_state, arcs in arcs_by_start_state.items()
    ]


def compose_grammar() -> Transducer:
    """Compose the transducers from ``build_cascade`` into a single transducer."""
    return functools.reduce(Transducer.compose, build_cascade())
