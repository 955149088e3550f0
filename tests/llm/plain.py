"""Small made-up texts and plain word rules, shared by the tests."""

import random
import re

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text, digits):
    """Terms of a text: runs of ASCII letters, with ``digits`` also digits, and of all characters beyond ASCII."""
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+" if digits else r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
    return re.findall(pattern, (text or "").translate(LOWER))


def prose(rng, n, letters="abcdé"):
    """``n`` made-up words of few letters, so that many repeat."""
    return " ".join("".join(rng.choices(letters, k=rng.choice((1, 1, 2, 3)))) for _ in range(n))


def made_up(n=120, seed=4):
    """(doc_id, text, lang, source): copies, odd white space and marks, null and empty texts, a very long one, missing columns."""
    rng, rows = random.Random(seed), [(7, None, None, None), (8, "", "en", None), (9, " \t\n", "xx", "lone"), (10, "É a-B c1　D", "en", "s1")]
    for i in range(20, 20 + n):
        text = rng.choice(rows)[1] if i % 4 == 0 else prose(rng, rng.choice((3, 30, 300)))
        rows.append((i * 7 % 1009, text, rng.choice(("en", "de")), f"s{rng.randrange(4)}"))
    return rows + [(2000, prose(rng, 60_000), "en", "s1")]


SCHEMA = "doc_id long, text string, lang string, source string"
