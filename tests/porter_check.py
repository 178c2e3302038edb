"""Plain-Python Porter stemmer (Snowball "porter" variant), used only to check the Spark version.

It follows the Snowball program step by step with explicit cursors and regions, so it shares no
code with the implementation it checks.
"""

VOWELS = set("aeiouy")


def _is_v(ch):
    return ch in VOWELS


def _regions(w):
    n = len(w)

    def after_vc(start):
        i = start
        while i < n and not _is_v(w[i]):
            i += 1
        if i >= n:
            return n
        while i < n and _is_v(w[i]):
            i += 1
        if i >= n:
            return n
        return i + 1

    p1 = after_vc(0)
    p2 = after_vc(p1) if p1 < n else n
    return p1, p2


def _short_v(w, end):
    """Snowball shortv tested backwards from position ``end``."""
    if end < 3:
        return False
    a, b, c = w[end - 3], w[end - 2], w[end - 1]
    return (not _is_v(a)) and _is_v(b) and not (_is_v(c) or c in "wxY")


def _longest(w, suffixes):
    best = None
    for s in suffixes:
        if w.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def stem(word):
    w = list(word)
    if w and w[0] == "y":
        w[0] = "Y"
    i = 0
    while i < len(w) - 1:
        if _is_v(w[i]) and w[i + 1] == "y":
            w[i + 1] = "Y"
            i += 2
        else:
            i += 1
    w = "".join(w)
    p1, p2 = _regions(w)

    # step 1a
    s = _longest(w, ["sses", "ies", "ss", "s"])
    if s == "sses":
        w = w[:-2]
    elif s == "ies":
        w = w[:-3] + "i"
    elif s == "s":
        w = w[:-1]

    # step 1b
    s = _longest(w, ["eed", "ed", "ing"])
    if s == "eed":
        if len(w) - 3 >= p1:
            w = w[:-1]
    elif s in ("ed", "ing"):
        base = w[: -len(s)]
        if any(_is_v(c) for c in base):
            w = base
            t = _longest(w, ["at", "bl", "iz", "bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt"])
            if t in ("at", "bl", "iz"):
                w = w + "e"
            elif t is not None:
                w = w[:-1]
            elif len(w) == p1 and _short_v(w, len(w)):
                w = w + "e"

    # step 1c
    if w and w[-1] in "yY" and any(_is_v(c) for c in w[:-1]):
        w = w[:-1] + "i"

    step2 = {
        "tional": "tion", "enci": "ence", "anci": "ance", "abli": "able", "entli": "ent",
        "eli": "e", "izer": "ize", "ization": "ize", "ational": "ate", "ation": "ate",
        "ator": "ate", "alli": "al", "alism": "al", "aliti": "al", "fulness": "ful",
        "ousli": "ous", "ousness": "ous", "iveness": "ive", "iviti": "ive", "biliti": "ble",
    }
    s = _longest(w, step2)
    if s is not None and len(w) - len(s) >= p1:
        w = w[: -len(s)] + step2[s]

    step3 = {"alize": "al", "icate": "ic", "iciti": "ic", "ical": "ic", "ative": "", "ful": "", "ness": ""}
    s = _longest(w, step3)
    if s is not None and len(w) - len(s) >= p1:
        w = w[: -len(s)] + step3[s]

    step4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
             "ou", "ism", "ate", "iti", "ous", "ive", "ize", "ion"]
    s = _longest(w, step4)
    if s is not None and len(w) - len(s) >= p2:
        if s != "ion":
            w = w[: -len(s)]
        elif len(w) > 3 and w[-4] in "st":
            w = w[:-3]

    # step 5a
    if w.endswith("e"):
        k = len(w) - 1
        if k >= p2 or (k >= p1 and not _short_v(w, k)):
            w = w[:-1]
    # step 5b
    if w.endswith("ll") and len(w) - 1 >= p2:
        w = w[:-1]
    return w.replace("Y", "y")
