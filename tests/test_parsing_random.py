"""Number parsing and the blank test on generated text, against a plain
Python statement of the same rules, all in one Spark job."""

from __future__ import annotations

import math
import random
import re

from recordsieve.functions.values import is_blank, number

ALPHABET = ["0", "1", "7", "9", ".", ",", "-", "+", "e", "E", " ", "\t", "a", "k", "g", "n", "N", "\n"]
WORDS = ["nan", "NaN", "None", "NaT", "null", "inf", "1e999", "1,234.5", "17,45", " 7 ", "\t21.6\t", "2.019e1"]


def _python_number(text):
    if text is None:
        return None
    t = text.strip(" \t").replace(",", ".")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return None if math.isinf(v) else v


def _python_blank(text):
    return text is None or text.strip(" \t").lower() in ("", "nan", "none", "nat")


def test_generated_texts(spark):
    rnd = random.Random(11)
    texts = [None] + WORDS
    for _ in range(3000):
        texts.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 8))))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, w string")
    got = {r["i"]: (r["n"], r["b"]) for r in df.select("i", number("w").alias("n"), is_blank("w").alias("b")).collect()}
    for i, t in enumerate(texts):
        want_n = _python_number(t)
        n, b = got[i]
        assert (n is None and want_n is None) or n == want_n, repr(t)
        assert b == _python_blank(t), repr(t)
