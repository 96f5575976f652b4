"""Plain-Python versions of the corpus operators, one text at a time, for small inputs."""

import re
import string

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def windows(words, width):
    return [tuple(words[i:i + width]) for i in range(max(len(words) - width, 0) + 1)] if words else []


def phrase_hits(text, items, width):
    """(words, words hit, names of items that occur) of one text."""
    words, hit, names = plain_words(text), set(), set()
    for name, item in items:
        for window in windows(plain_words(item), width):
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)
