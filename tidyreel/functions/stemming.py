"""The Porter2 English stemming algorithm, implemented as a chain of regex replacements."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common English words that carry no meaning in a search.
ENGLISH_STOP_WORDS = """
    a about above after again against all am an and any are as at be because been before being
    below between both but by can did do does doing don down during each few for from further had
    has have having he her here hers herself him himself his how i if in into is it its itself just
    me more most my myself no nor not now of off on once only or other our ours ourselves out over
    own s same she should so some such t than that the their theirs them themselves then there
    these they this those through to too under until up very was we were what when where which
    while who whom why will with you your yours yourself yourselves
""".split()

# Porter2 exceptions, whose stems are looked up rather than derived from the rules.
_UNCHANGED = "andes atlas bias cosmos howe news sky".split()
_INVARIANT_AFTER_PLURAL_STEP = (
    "canning earring exceed herring inning outing proceed succeed".split()
)
_IRREGULAR_STEMS = {
    "dying": "die",
    "early": "earli",
    "gently": "gentl",
    "idly": "idl",
    "lying": "lie",
    "only": "onli",
    "singly": "singl",
    "skies": "sky",
    "skis": "ski",
    "tying": "tie",
    "ugly": "ugli",
    **{word: word for word in _UNCHANGED},
    **{
        word + ending: word
        for word in _INVARIANT_AFTER_PLURAL_STEP
        for ending in ("", "s")
    },
}

# Patterns for the text before a suffix. "|" marks the suffix start, and "Y" is a consonant y.
_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy|]"
_SYLLABLE = f"{_CONSONANT}*+{_VOWEL}++{_CONSONANT}"
_BEFORE_R1 = f"(?>gener|commun|arsen|{_SYLLABLE})"
_IN_R1 = f"{_BEFORE_R1}.*"
_IN_R2 = f"{_BEFORE_R1}{_SYLLABLE}.*"
_HAS_VOWEL = f"(?={_CONSONANT}*+{_VOWEL})"
_ENDS_IN_SHORT_SYLLABLE = (
    f"(?:.*{_CONSONANT}{_VOWEL}[^aeiouywxY|]|{_VOWEL}{_CONSONANT})"
)
_PARTICIPLE_SUFFIXES = "ed|edly|ing|ingly"

# Each step finds its longest matching suffix and applies the first matching rule.
# A rule is (suffixes, required prefix pattern, suffix replacement).
_STEPS = [
    [
        ("sses", ".*", "ss"),
        ("ied|ies", "..+", "i"),
        ("ied|ies", ".*", "ie"),
        ("ss", ".*", "ss"),
        ("us", ".*", "us"),
        ("s", f"{_CONSONANT}*+{_VOWEL}.+", ""),
    ],
    [
        ("eed|eedly", _IN_R1, "ee"),
        (_PARTICIPLE_SUFFIXES, f"{_HAS_VOWEL}.*(?:at|bl|iz)", "e"),
        (_PARTICIPLE_SUFFIXES, f"{_HAS_VOWEL}.*(?:bb|dd|ff|gg|mm|nn|pp|rr|tt)", "<"),
        (_PARTICIPLE_SUFFIXES, rf"(?={_BEFORE_R1}\|){_ENDS_IN_SHORT_SYLLABLE}", "e"),
        (_PARTICIPLE_SUFFIXES, f"{_HAS_VOWEL}.*", ""),
    ],
    # The previous step marks a doubled consonant with "<". Drop the marker and one letter.
    [(".<", ".*", "")],
    [("y|Y", f".+{_CONSONANT}", "i")],
    [
        ("abli", _IN_R1, "able"),
        ("alism|aliti|alli", _IN_R1, "al"),
        ("anci", _IN_R1, "ance"),
        ("ation|ational|ator", _IN_R1, "ate"),
        ("biliti|bli", _IN_R1, "ble"),
        ("enci", _IN_R1, "ence"),
        ("entli", _IN_R1, "ent"),
        ("fulli|fulness", _IN_R1, "ful"),
        ("iveness|iviti", _IN_R1, "ive"),
        ("ization|izer", _IN_R1, "ize"),
        ("lessli", _IN_R1, "less"),
        ("li", f"{_IN_R1}(?<=[cdeghkmnrt])", ""),
        ("ogi", f"{_IN_R1}(?<=l)", "og"),
        ("ousli|ousness", _IN_R1, "ous"),
        ("tional", _IN_R1, "tion"),
    ],
    [
        ("alize", _IN_R1, "al"),
        ("ational", _IN_R1, "ate"),
        ("ative", _IN_R2, ""),
        ("ful|ness", _IN_R1, ""),
        ("ical|icate|iciti", _IN_R1, "ic"),
        ("tional", _IN_R1, "tion"),
    ],
    [
        (
            "able|al|ance|ant|ate|ement|ence|ent|er|ible|ic|ism|iti|ive|ize|ment|ous",
            _IN_R2,
            "",
        ),
        ("ion", f"{_IN_R2}(?<=[st])", ""),
    ],
    [
        ("e", _IN_R2, ""),
        ("e", rf"(?!{_ENDS_IN_SHORT_SYLLABLE}\|){_IN_R1}", ""),
        ("l", f"{_IN_R2}(?<=l)", ""),
    ],
]


def english_stem(word: Column) -> Column:
    """Return the stem of a lowercase alphanumeric word, e.g. ``chased`` becomes ``chase``.

    This evaluates about fifty regexes, so apply it to a vocabulary rather than to every token.
    """
    stem = F.regexp_replace(word, f"(^|{_VOWEL})y", "$1Y")
    for rules in _STEPS:
        any_suffix = "|".join(suffixes for suffixes, _, _ in rules)
        stem = F.regexp_replace(stem, f"(?:{any_suffix})$", "|$0")
        for suffixes, prefix, replacement in rules:
            stem = F.regexp_replace(
                stem, rf"^({prefix})\|(?:{suffixes})$", f"$1{replacement}"
            )
        stem = F.replace(stem, F.lit("|"))
    irregular_stems = F.create_map(
        *map(F.lit, chain.from_iterable(_IRREGULAR_STEMS.items()))
    )
    return F.coalesce(
        F.try_element_at(irregular_stems, word),
        F.when(F.length(word) <= 2, word),
        F.translate(stem, "Y", "y"),
    )
