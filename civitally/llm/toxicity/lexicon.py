"""Seed words and weights that the grammar uses before training.

Each list has one or two lines per language: English, German, French and Spanish, in that order.
"""

from civitally.llm.toxicity.transducers import (
    FILLER,
    HARM,
    INSULT,
    INTENT,
    NEGATOR,
    NEW_LINE,
    PAUSE,
    PERSON,
    QUOTE,
    REPORTER,
    STOP,
)

# Words that are abusive in almost any context.
_INSULTS = """
    idiot idiots moron morons imbecile cretin dimwit halfwit scumbag asshole bastard
    vollidiot dummkopf trottel arschloch mistkerl
    imbécile crétin abruti connard salaud
    idiota imbécil gilipollas cabrón pendejo
"""
# Words that are abusive when directed at a person.
_PEJORATIVES = """
    stupid dumb ugly useless worthless pathetic disgusting
    fool loser clown jerk freak pig scum trash garbage
    dumm blöd widerlich versager abschaum schwein
    stupide minable pitoyable ordure
    estúpido tonto inútil asqueroso payaso basura
"""
_HARM_VERBS = """
    kill murder hurt stab shoot strangle punch torture
    töten umbringen erschießen verprügeln
    tuer frapper étrangler
    matar golpear apuñalar
"""
_INTENT_MARKERS = """
    will shall gonna going should i'll we'll
    werde werden
    vais allons
    voy vamos
"""
_SECOND_PERSON_WORDS = """
    you you're your yourself yourselves
    du dich dir euch
    tu toi te vous
    tú eres usted ustedes
"""
# Copulas, articles and intensifiers, which do not count towards a cue's scope.
_FILLERS = """
    am is are was were be a an to such so very really total complete ever
    bist ist seid ein eine sehr
    es est êtes un une très
    sois una tan muy
"""
_NEGATORS = """
    not no never nobody isn't aren't wasn't don't doesn't won't wouldn't
    nicht kein keine nie niemals
    pas jamais
    nunca jamás
"""
_REPORTING_VERBS = """
    said says wrote writes called calls told shouted claimed quoted
    sagte schrieb nannte
    dit écrit traité
    dijo escribió llamó
"""

# Maps each word to its token class and log-odds weight.
SEED_WORDS = {
    word: (symbol, weight)
    for words, symbol, weight in [
        (_INSULTS.split(), INSULT, 4.0),
        (_PEJORATIVES.split(), INSULT, 1.5),
        (_HARM_VERBS.split(), HARM, 0.0),
        (_INTENT_MARKERS.split(), INTENT, 0.0),
        (_SECOND_PERSON_WORDS.split(), PERSON, 0.0),
        (_FILLERS.split(), FILLER, 0.0),
        (_NEGATORS.split(), NEGATOR, 0.0),
        (_REPORTING_VERBS.split(), REPORTER, 0.0),
        ('"“”„«»', QUOTE, 0.0),
        (",;:", PAUSE, 0.0),
        (".!?", STOP, 0.0),
        ("\n", NEW_LINE, 0.0),
    ]
    for word in words
}

# Contribution of each transducer cue to the log odds of its clause.
SEED_CUES = {
    "clause": -4.5,
    "insult": 0.0,
    "piled": 0.5,
    "threat": 2.0,
    "bare harm": -1.0,
    "aimed": 4.5,
    "negated": -5.0,
    "reported": -4.5,
}
