"""Word stemmers written from the published algorithms.

English: M. F. Porter, "An algorithm for suffix stripping", 1980, with the two
step-2 rules of Porter's own reference implementation (bli -> ble, logi -> log).
Russian: the Snowball Russian stemming algorithm.
These run once per distinct vocabulary word, never per token.
"""

from __future__ import annotations

# ---------------------------------------------------------------- English (Porter)

_STEP2 = (("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
          ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"), ("ization", "ize"),
          ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
          ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"), ("logi", "log"))
_STEP3 = (("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""),
          ("ness", ""))
_STEP4 = ("al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou", "ism",
          "ate", "iti", "ous", "ive", "ize")


def _is_cons(w: str, i: int) -> bool:
    ch = w[i]
    if ch in "aeiou":
        return False
    if ch == "y":
        return i == 0 or not _is_cons(w, i - 1)
    return True


def _measure(stem: str) -> int:
    """Number of VC sequences in ``stem``."""
    m, prev_vowel = 0, False
    for i in range(len(stem)):
        vowel = not _is_cons(stem, i)
        if prev_vowel and not vowel:
            m += 1
        prev_vowel = vowel
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_cons(stem, i) for i in range(len(stem)))


def _double_cons(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _is_cons(w, len(w) - 1)


def _cvc(w: str) -> bool:
    if len(w) < 3:
        return False
    n = len(w)
    return (_is_cons(w, n - 3) and not _is_cons(w, n - 2) and _is_cons(w, n - 1) and w[-1] not in "wxy")


def porter(word: str) -> str:
    w = word
    if len(w) <= 2:
        return w
    # step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # step 1b
    again = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w, again = w[:-2], True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w, again = w[:-3], True
    if again:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _double_cons(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    # step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # steps 2 and 3
    for rules in (_STEP2, _STEP3):
        for suffix, repl in rules:
            if w.endswith(suffix):
                if _measure(w[:-len(suffix)]) > 0:
                    w = w[:-len(suffix)] + repl
                break
    # step 4
    for suffix in sorted(_STEP4, key=len, reverse=True):
        if w.endswith(suffix):
            stem = w[:-len(suffix)]
            if _measure(stem) > 1 and (suffix != "ion" or stem.endswith(("s", "t"))):
                w = stem
            break
    # step 5a
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # step 5b
    if _measure(w) > 1 and _double_cons(w) and w.endswith("l"):
        w = w[:-1]
    return w


# ---------------------------------------------------------------- Russian (Snowball)

_RU_VOWELS = "аеиоуыэюя"
# Endings of the Snowball Russian algorithm; "group 1" endings must follow а or я.
_PERFECTIVE_GERUND_1 = ("в", "вши", "вшись")
_PERFECTIVE_GERUND_2 = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
_ADJECTIVE = ("ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым", "ом", "его", "ого",
              "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею")
_PARTICIPLE_1 = ("ем", "нн", "вш", "ющ", "щ")
_PARTICIPLE_2 = ("ивш", "ывш", "ующ")
_REFLEXIVE = ("ся", "сь")
_VERB_1 = ("ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны", "ть", "ешь", "нно")
_VERB_2 = ("ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им", "ым", "ен",
           "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть", "ишь", "ую", "ю")
_NOUN = ("а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей", "ой", "ий", "й",
         "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы", "ь", "ию", "ью", "ю", "ия", "ья",
         "я")
_SUPERLATIVE = ("ейш", "ейше")
_DERIVATIONAL = ("ост", "ость")


def _regions(w: str) -> tuple[int, int]:
    """Start indexes of RV and R2."""
    rv = next((i + 1 for i, c in enumerate(w) if c in _RU_VOWELS), len(w))

    def r_after(start: int) -> int:
        for i in range(start + 1, len(w)):
            if w[i] not in _RU_VOWELS and w[i - 1] in _RU_VOWELS:
                return i + 1
        return len(w)

    r1 = r_after(0)
    return rv, r_after(r1) if r1 < len(w) else len(w)


def _strip(w: str, start: int, group1: tuple[str, ...], group2: tuple[str, ...] = ()) -> str | None:
    """Remove the longest ending in ``w[start:]``; group-1 endings need a preceding а or я."""
    best = None
    for e in group1:
        if w.endswith(e) and len(w) - len(e) - 1 >= start and w[-len(e) - 1] in "ая":
            if best is None or len(e) > len(best[0]):
                best = (e, True)
    for e in group2:
        if w.endswith(e) and len(w) - len(e) >= start:
            if best is None or len(e) > len(best[0]):
                best = (e, False)
    return None if best is None else w[:-len(best[0])]


def russian(word: str) -> str:
    w = word.replace("ё", "е")
    rv, r2 = _regions(w)
    if rv >= len(w):
        return w
    out = _strip(w, rv, _PERFECTIVE_GERUND_1, _PERFECTIVE_GERUND_2)
    if out is None:
        w = _strip(w, rv, (), _REFLEXIVE) or w
        adj = _strip(w, rv, (), _ADJECTIVE)
        if adj is not None:
            w = _strip(adj, rv, _PARTICIPLE_1, _PARTICIPLE_2) or adj
        else:
            verb = _strip(w, rv, _VERB_1, _VERB_2)
            if verb is not None:
                w = verb
            else:
                w = _strip(w, rv, (), _NOUN) or w
    else:
        w = out
    if w.endswith("и") and len(w) - 1 >= rv:
        w = w[:-1]
    deriv = _strip(w, r2, (), _DERIVATIONAL)
    if deriv is not None:
        w = deriv
    if w.endswith("нн") and len(w) - 2 >= rv:
        w = w[:-1]
    else:
        sup = _strip(w, rv, (), _SUPERLATIVE)
        if sup is not None:
            w = sup
            if w.endswith("нн") and len(w) - 2 >= rv:
                w = w[:-1]
        elif w.endswith("ь") and len(w) - 1 >= rv:
            w = w[:-1]
    return w
