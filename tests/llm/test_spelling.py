import random
import re
from collections import Counter

from channelstream.llm.spelling import spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(texts, shortest=5, least=3):
    counts = Counter()
    for text in texts:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts.update(re.findall("[a-zÀ-ÿ]+", text))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    rows, forms = {}, {}
    for w, n in counts.items():
        others = sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v))
        if others and counts[others[0]] >= 2 * n:
            forms[w] = others[0]
        rows[w] = (n, len(others), counts.get(forms.get(w)))
    out = []
    for w, row in rows.items():
        root = w
        while root in forms:
            root = forms[root]
        out.append((w, forms.get(w), root, *row))
    return sorted(out)


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(8)
    letters = "aabbcÀé"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(3, 9))) for _ in range(250)]
    texts = [rng.choice([" ", "-", "1", "_"]).join(rng.choices(words, weights=[1 + i % 9 * 3 for i in range(250)], k=40)) for _ in range(120)]
    texts += [None, "", "12 -", "x" * 50000, "Straße STRASSE", "aaaaa aaaaaa aaaaaaa " * 5, "aaaaaa " * 9, "aaaaaaa " * 40]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = spelling_variants(df.repartition(3))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = by_hand(texts)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert any(form != root and form for _, form, root, *_ in expected)  # ways of several steps occur


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
