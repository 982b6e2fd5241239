import time

from growthlens.llm import leaks

# Questions and documents made up for the test.
ITEMS = [
    (1, "A train leaves Paris at 9 and travels 120 km in 2 hours. How fast does the train go if Anna boards in Lyon?"),
    (2, "If Tom has 3 apples and gives 3 apples to his sister, how many apples are left for Tom?"),
    (3, "too short"), (4, None), (5, ""),
]
FILLER = "some other words that mean nothing at all stand here before and after the passage "
DOCS = [
    (10, FILLER + ITEMS[0][1] + " " + FILLER), (11, FILLER + ITEMS[0][1].replace("Paris", "Rome").replace("120 km", "45 miles")),
    (12, "if Ann has 7 apples and gives 7 apples to his sister, how many apples are left for Ann?"),
    # The same template, but one value of the item has two in the document.
    (13, "if Ann has 7 apples and gives 8 apples to his sister, how many apples are left for Bob?"),
    (14, FILLER * 30), (15, None), (16, ""), (17, "1 2 3 4 5 6 7 8 9 " * 50), (18, "Tom has 3 apples and gives"),
    (19, (FILLER + "\n") * 2000 + ITEMS[0][1].upper()), (10, FILLER + ITEMS[0][1]),
]


def test_re_parameterised_items(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in DOCS], "doc_id long, text string, item_id int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, items).collect()}
    assert found == {(10, 1), (11, 1), (12, 2), (19, 1)}
    clean = leaks.without_leaks(docs, items)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in DOCS} - {i for i, _ in found}
    assert leaks.find_leaks(docs.limit(0), items).count() == leaks.find_leaks(docs, items.limit(0)).count() == 0


def test_values_of_other_lengths_and_added_words(spark):
    # Made up for the test.
    item = ("yesterday morning before school 5 children were walking slowly towards the old market where Anna "
            "was selling fresh bread with some honey on it")
    docs = [(1, item.replace("Anna", "Mary Ann").replace("5", "5 000")), (2, item.replace("slowly", "very slowly").replace("fresh", "fresh warm")),
            (3, "yesterday morning before school 5 children " + FILLER * 20 + "was selling fresh bread with some honey on it")]
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {1, 2}


def test_names_that_begin_sentences(spark):
    # Made up for the test.
    item = "Tom has 3 apples. Anna has 5 pears. Tom gives Anna 2 apples. Who has more fruit then?"
    other = "Sue has 7 apples. Ben has 9 pears. Sue gives Ben 4 apples. Who has more fruit then?"
    docs = [(1, FILLER + other), (2, FILLER + item.lower()), (3, FILLER)]
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {1, 2}


def test_repetitive_texts_take_little_time(spark):
    # Made up for the test: every window of the item comes a thousand times.
    text = "Tom has 3 apples and 5 pears today. " * 700
    start = time.monotonic()
    words = leaks.Words()
    at, _, _ = leaks.windows(text, words, 5)
    pairs = [{"at": int(a) % 8, "doc_at": int(a), "slots": [1], "doc_slots": [1]} for a in at]
    assert leaks.largest_occurrence(pairs, 5_000) and time.monotonic() - start < 1
    found = leaks.find_leaks(spark.createDataFrame([(1, text), (2, FILLER * 300)], "doc_id long, text string"),
                             spark.createDataFrame([(1, text)], "item_id long, text string"))
    assert [r.doc_id for r in found.collect()] == [1]


def test_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, ITEMS[0][1]), (None, FILLER), (None, None), (7, FILLER), (7, ITEMS[0][1])], "doc_id long, text string")
    clean = leaks.without_leaks(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted([(None, FILLER), (None, None), (7, FILLER)], key=str)


def test_whole_items_and_no_others(spark, mid_dir):
    def plain(text):
        return " ".join("".join(c if c.isalnum() else " " for c in (text or "")).lower().split())

    items = [(r.item_id, f" {plain(r.text)} ") for r in spark.read.parquet(f"{mid_dir}/benchmark.parquet").collect()]
    docs = [(r.doc_id, f" {plain(r.text)} ") for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()]
    want = {(d, i) for d, text in docs for i, item in items if item in text}
    got = {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(spark, mid_dir).collect()}
    assert want and want == got
