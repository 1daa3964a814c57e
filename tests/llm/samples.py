"""Small document tables for the corpus tests; all texts are made up."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id bigint, text string, source string, size string, row string"


def words(text):
    """Words by the pattern itself, with only A-Z folded."""
    return WORD.findall((text or "").translate(FOLD))


def shingles(text):
    own = words(text)
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def sentences(rng, count, size=9):
    return " ".join(" ".join(f"w{rng.randrange(4000)}é" for _ in range(size)).capitalize() + "."
                    for _ in range(count))


def documents(seed=0, count=60):
    """Documents with exact and near copies, odd white space, nulls, an empty and a long text.

    The columns ``size`` and ``row`` clash with names that the operators use themselves.
    """
    rng = random.Random(seed)
    texts = [sentences(rng, rng.randint(1, 12)) for _ in range(count)]
    for i in range(0, count // 3, 2):
        near = texts[i].split(" ")
        near[rng.randrange(len(near))] = "changed"
        texts += [texts[i], " ".join(near), " ".join(near[:-1])]
    texts += [None, "", "   \n\t ", "One", "two words", "a b c \x0bd", sentences(rng, 3000),
              "x" * 400_000, "▁ mark  two\n\nlines \U0001F600", "0", "\x00 nul"]
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, "own", "own") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[5], "s1", None, None), (7, "same id, other text", "s2", "", "")]
