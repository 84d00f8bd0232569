"""Snowball English (Porter2) stemming of one lower-case word.

This is the per-word step of the published Porter2 algorithm; the corpus job
in ``sprintlens.operators.text`` runs it on executors over Arrow batches and
keeps a per-worker cache, because a corpus repeats a small set of words.
"""

from __future__ import annotations

from functools import lru_cache

VOWELS = frozenset("aeiouy")
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
LI_ENDINGS = frozenset("cdeghkmnrt")

# Words the algorithm stems by lookup instead of by rule.
EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words that stay as they are once possessive and plural endings are gone.
KEPT_AFTER_PLURALS = frozenset("inning outing canning herring earring proceed exceed succeed".split())

# Prefixes whose end marks the start of region R1 directly.
R1_PREFIXES = ("gener", "commun", "arsen")

STEP1B = ("eedly", "ingly", "edly", "eed", "ing", "ed")

# Step 2 and step 3 suffixes with their replacements, tried longest first.
STEP2 = {
    "ization": "ize", "ational": "ate", "fulness": "ful", "ousness": "ous",
    "iveness": "ive", "tional": "tion", "biliti": "ble", "lessli": "less",
    "entli": "ent", "ation": "ate", "alism": "al", "aliti": "al", "ousli": "ous",
    "iviti": "ive", "fulli": "ful", "enci": "ence", "anci": "ance", "abli": "able",
    "izer": "ize", "ator": "ate", "alli": "al", "bli": "ble", "ogi": "og", "li": "",
}
STEP3 = {
    "ational": "ate", "tional": "tion", "alize": "al", "icate": "ic", "iciti": "ic",
    "ative": "", "ical": "ic", "ness": "", "ful": "",
}
STEP4 = (
    "ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate",
    "iti", "ous", "ive", "ize", "ion", "al", "er", "ic",
)


def _region_after_vc(word: str, start: int) -> int:
    """Index just after the first non-vowel that follows a vowel, from ``start``."""
    for i in range(start + 1, len(word)):
        if word[i] not in VOWELS and word[i - 1] in VOWELS:
            return i + 1
    return len(word)


def _short_syllable_at_end(word: str) -> bool:
    if len(word) >= 3:
        return (
            word[-3] not in VOWELS
            and word[-2] in VOWELS
            and word[-1] not in VOWELS
            and word[-1] not in "wxY"
        )
    return len(word) == 2 and word[0] in VOWELS and word[1] not in VOWELS


def _longest(word: str, suffixes) -> str | None:
    for suf in sorted(suffixes, key=len, reverse=True):
        if word.endswith(suf):
            return suf
    return None


@lru_cache(maxsize=1 << 18)
def stem(word: str) -> str:
    """The Porter2 stem of ``word``; words of two letters or fewer are kept."""
    word = word.lower()
    if len(word) <= 2:
        return word
    if word in EXCEPTIONS:
        return EXCEPTIONS[word]
    if word.startswith("'"):
        word = word[1:]
    chars = list(word)
    for i, ch in enumerate(chars):
        if ch == "y" and (i == 0 or chars[i - 1] in VOWELS):
            chars[i] = "Y"
    word = "".join(chars)

    prefix = next((p for p in R1_PREFIXES if word.startswith(p)), None)
    r1 = len(prefix) if prefix else _region_after_vc(word, 0)
    r2 = _region_after_vc(word, r1)

    def in_r1(suf: str) -> bool:
        return len(word) - len(suf) >= r1

    def in_r2(suf: str) -> bool:
        return len(word) - len(suf) >= r2

    # Step 0: possessive endings.
    suf = _longest(word, ("'s'", "'s", "'"))
    if suf:
        word = word[: -len(suf)]

    # Step 1a: plurals.
    suf = _longest(word, ("sses", "ied", "ies", "us", "ss", "s"))
    if suf == "sses":
        word = word[:-2]
    elif suf in ("ied", "ies"):
        word = word[:-2] if len(word) - 3 > 1 else word[:-1]
    elif suf == "s":
        if any(ch in VOWELS for ch in word[:-2]):
            word = word[:-1]

    if word in KEPT_AFTER_PLURALS:
        return word

    # Step 1b: past tense and gerunds.
    suf = _longest(word, STEP1B)
    if suf in ("eed", "eedly"):
        if in_r1(suf):
            word = word[: -len(suf)] + "ee"
    elif suf:
        stem_part = word[: -len(suf)]
        if any(ch in VOWELS for ch in stem_part):
            word = stem_part
            if word.endswith(("at", "bl", "iz")):
                word += "e"
            elif word.endswith(DOUBLES):
                word = word[:-1]
            elif r1 >= len(word) and _short_syllable_at_end(word):
                word += "e"

    # Step 1c: final y after a consonant that is not the first letter.
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"

    # Step 2.
    suf = _longest(word, STEP2)
    if suf and in_r1(suf):
        if suf == "ogi":
            if word[-4:-3] == "l":
                word = word[:-3] + "og"
        elif suf == "li":
            if word[-3:-2] in LI_ENDINGS and len(word) >= 3:
                word = word[:-2]
        else:
            word = word[: -len(suf)] + STEP2[suf]

    # Step 3.
    suf = _longest(word, STEP3)
    if suf and in_r1(suf):
        if suf == "ative":
            if in_r2(suf):
                word = word[:-5]
        else:
            word = word[: -len(suf)] + STEP3[suf]

    # Step 4.
    suf = _longest(word, STEP4)
    if suf and in_r2(suf):
        if suf == "ion":
            if word[-4:-3] in ("s", "t") and len(word) >= 4:
                word = word[:-3]
        else:
            word = word[: -len(suf)]

    # Step 5.
    if word.endswith("l") and in_r2("l") and word[-2:-1] == "l":
        word = word[:-1]
    elif word.endswith("e"):
        if in_r2("e"):
            word = word[:-1]
        elif in_r1("e") and not _short_syllable_at_end(word[:-1]):
            word = word[:-1]

    return word.replace("Y", "y")
