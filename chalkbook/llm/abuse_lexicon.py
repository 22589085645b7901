"""Word roles for the abuse grammar, with a seed lexicon in English, German, French and Spanish."""

INSULT = "insult"
HARM = "harm"  # A violent word that precedes its target: "hurt you".
FATE = "fate"  # A violent word that follows its target: "dich töten".
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
END = "end"
OTHER = "other"

ROLES = (INSULT, HARM, FATE, TARGET, NEGATION, REPORT, QUOTE, PAUSE, END, OTHER)

# A wildcard entry such as "idiot*" matches every word with that stem. Stems must have one of these lengths.
STEM_LENGTHS = (4, 5, 6)

_WORDS_BY_ROLE = {
    INSULT: """
        asshole assholes bastard bastards bitch clown clowns cretin disgusting dumb dumbass fool fools idiot* imbecile
        jerk loser losers moron moronic morons pathetic scum scumbag stupid trash ugly vermin worthless
        abschaum arschloch dumm dummkopf mistkerl trottel versager vollidiot widerlich
        abruti connard connasse crétin imbécile minable salaud salope stupide
        asqueroso cabrón estúpida estúpido gilipollas imbécil pendejo""",
    HARM: "choke hurt kill murder punch shoot stab strangle torture erschieße töte",
    FATE: """
        dead suffer erschießen töten umbringen buter égorger frapper tuer apuñalar golpear matar mataré""",
    TARGET: """
        you your yourself yourselves du dich dir dein deine euch tu te toi vous tú eres sois usted ustedes""",
    NEGATION: """
        ain't aren't can't cannot don't isn't never no nobody not wasn't weren't won't wouldn't
        kein keine nicht nie niemals aucun jamais pas jamás nadie nunca""",
    REPORT: """
        called claimed quoted reported said says shouted told wrote yelled nannte sagte schrieb
        déclaré disait dit écrit dijo escribió llamó""",
    QUOTE: '" “ ” „ « »',
    PAUSE: ",",
    END: "although but however aber sondern cependant mais pero sino",
}

SEED_LEXICON = {
    word: role for role, words in _WORDS_BY_ROLE.items() for word in words.split()
}


def candidate_stems(word: str) -> list[str]:
    """Return the wildcard stem entries that would match a word."""
    return [f"{word[:length]}*" for length in STEM_LENGTHS if len(word) >= length]
