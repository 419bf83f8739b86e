"""Spelling variants against a brute-force search on made-up words."""

import random
import re
from collections import Counter

from tidelake.llm.spelling import group_variants, neighbours


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def test_groups_equal_brute_force(spark):
    draw = random.Random(3)
    common = ["".join(draw.choices("abé", k=draw.randint(3, 8))) for _ in range(60)]
    texts = [None, "", "12 34", "ABC abc, ÉaÉ éaé abc", "x" * 5000, "kkkkk " * 200 + "kkkkm " * 20 + "kkkmm " * 2]
    for _ in range(150):
        word = draw.choice(common)
        texts.append(" ".join([word] * draw.choice([1, 2, 5, 30])) + "-" + word[1:] + "." + draw.choice("abcé") + word)
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]{3,}", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    words = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}

    def form(w):
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        return best if best and words[best] >= 10 * words[w] else None

    def root(w):
        return root(form(w)) if form(w) else w

    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r.word: r for r in group_variants(docs, least_letters=3).collect()}
    assert {w: (r.n, r.n_near, r.form, r.form_n, r.root) for w, r in found.items()} == {
        w: (n, len(near[w]), form(w), words.get(form(w)), root(w)) for w, n in words.items()}
    assert any(r.root != (r.form or r.word) for r in found.values())


def test_long_words_and_empty_tables(spark):
    draw = random.Random(4)
    words = set()
    for size in (38, 39, 40, 41, 900):
        word = "".join(draw.choices("abc", k=size))
        at = draw.randrange(size)
        words |= {word, word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1:], word + "z", word[1:], "q" + word[:-1]}
    table = spark.createDataFrame([(w,) for w in words], "word string")
    found = neighbours(table).collect()
    assert sorted((r.word, r.near) for r in found) == sorted((a, b) for a in words for b in words if one_edit(a, b))
    assert group_variants(spark.createDataFrame([], "text string")).count() == 0
