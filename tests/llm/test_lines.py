import random

from growthlens.llm import lines


def apart(a, b):
    """At most one unit replaced, inserted or deleted."""
    if abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    k = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return long[k + 1:] == short[k + (len(short) == len(long)):]


def near(a, b):
    """By words if one line has ten, else by characters if one has ten of those."""
    words = a.split(" "), b.split(" ")
    if max(map(len, words)) >= 10:
        return apart(*words)
    return max(len(a), len(b)) >= 10 and apart(a, b)


def expected(docs):
    places = sorted(((i is not None, i or 0, n, line) for i, text in set(docs) if text is not None
                     for n, line in enumerate(text.split("\n")) if line))
    gone, seen = set(), []
    for known, i, n, line in places:
        if any(line == other or near(line, other) for other in seen):
            gone.add((i if known else None, n))
        seen.append(line)
    return [(i, None if text is None else "\n".join(
        line for n, line in enumerate(text.split("\n")) if (i, n) not in gone)) for i, text in docs]


def check(spark, docs):
    table = spark.createDataFrame([(i, 0, t, "x") for i, t in docs], "doc_id long, line_no int, text string, at string")
    out = lines.without_repeated_lines(table)
    assert out.columns == table.columns
    key = str
    assert sorted(((r.doc_id, r.text) for r in out.collect()), key=key) == sorted(expected(docs), key=key)


def test_against_all_pairs(spark):
    rng = random.Random(1)
    pool = [[rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(rng.randint(8, 14))] for _ in range(25)]

    def line():
        words = list(rng.choice(pool))
        for _ in range(rng.choice((0, 0, 1, 1, 2))):
            k = rng.randrange(len(words))
            words[k:k + rng.randrange(2)] = rng.choice(([], ["new"], ["old"]))
        return " ".join(words)

    check(spark, [(i, "\n".join(line() for _ in range(rng.randint(1, 6)))) for i in range(60)])


def test_short_lines(spark):
    rng = random.Random(2)
    # Made up for the test, like all lines here.
    pool = ["Share this page", "Share this  page", "été à la mer", "one two three four five six seven eight nine", "0123456789", "a b c d e", "longer text of 9 words"]

    def line():
        text = rng.choice(pool)
        for _ in range(rng.choice((0, 1, 1, 2))):
            k = rng.randrange(len(text))
            text = text[:k] + rng.choice(("", ".", " ", "x", " ten")) + text[k + rng.randrange(2):]
        return text

    check(spark, [(i, "\n".join(line() for _ in range(rng.randint(1, 5)))) for i in range(60)])
    nine = "one two three four five six seven eight nine"
    table = spark.createDataFrame([(1, "Share this page\n" + nine), (2, "Share this page.\n" + nine + " ten")], "doc_id long, text string")
    assert [r.text for r in lines.without_repeated_lines(table).orderBy("doc_id").collect()] == ["Share this page\n" + nine, ""]


def test_odd_rows(spark):
    long = " ".join(map(str, range(3000)))
    check(spark, [(1, "a\n\na\n"), (2, ""), (3, None), (None, "b\nc"), (4, "c\nb\nd"), (5, "a"), (5, "a"), (6, "\n\n"),
                  (7, long), (8, long.replace(" 1500 ", " x ")), (9, "x " + long), (10, "x y " + long)])
    assert lines.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
