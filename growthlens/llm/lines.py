"""Repeated lines across a corpus, equal or one word apart, with Spark functions only.

Every line but its earliest occurrence goes, by document id and line number.  So does a line
that is one edit away from an earlier one: a unit replaced, inserted or deleted.  The units are
words if one of the two has ``LEAST_UNITS`` words or more, and characters if both have fewer words
but one has as many characters.  Words are what single spaces separate.  All comparisons are made
on the input, not on what is left.

Near lines are found in their deletion neighbourhoods.  Leaving out a unit, or marking a gap
between two, gives a variant of the line; lines at most one edit apart share one.  The
variants are hashed, lines join the earliest with an equal variant, and the units around the
gap are then compared.  One edit leaves the first or the last half of a line as it was, so
only lines that share a half with another are expanded.

Empty lines always stay.  A null text stays null, and a text all of whose lines go becomes
empty.  Documents without an id come before all others, and rows that repeat a document have
the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.llm.frames import carried
from growthlens.session import kept, table_path

LEAST_UNITS = 10
WORDS, CHARACTERS = 0, 1
#: Bits of the filter for halves that lines share; its size, and so that of its broadcast, is fixed.
FILTER_BITS = 1 << 26
PART_BITS = 32_768


def all_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, h1, h2) of every line that is not empty; h1 and h2 are independent hashes of the line."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where("line != ''")
            .withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit(1), "line")}))


def word_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def in_units(lines: DataFrame) -> DataFrame:
    """The lines with their ``kind`` of units, those as ``line`` with single spaces between, and their number as ``words``.

    A line with one word too few to be compared by words has a row for each kind, as it may be near a longer one.
    """
    words, characters = word_count(F.col("line")), F.length("line")
    # A line has no line breaks, so they can stand for its own spaces.
    spaced = F.regexp_replace(F.translate("line", " ", "\n"), "(?s)(.)(?=.)", "$1 ")

    def units(kind: int, line: Column, count: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), line.alias("line"), count.alias("words"))

    kinds = F.array(F.when(words >= LEAST_UNITS - 1, units(WORDS, F.col("line"), words)),
                    F.when((words < LEAST_UNITS) & (characters >= LEAST_UNITS - 1), units(CHARACTERS, spaced, characters)))
    return lines.select("doc_id", "line_no", "h1", "h2", F.explode(F.array_compact(kinds)).alias("u")).select("doc_id", "line_no", "h1", "h2", "u.*")


def half_keys(kind: Column, line: Column, words: Column) -> Column:
    """Hashes of the line's first and last half, for its own number of units and for one less, each with its side."""
    def half(side: int, count: Column) -> Column:
        part = F.call_function("substring_index", line, F.lit(" "), count if side == 0 else -count)
        return F.struct(F.lit(side).alias("side"), F.xxhash64(F.lit(side) + 2 * kind, count, part).alias("half"))

    first = F.floor(words / 2).cast("int")
    other = F.when(words % 2 == 0, half(0, first - 1)).otherwise(half(1, first))
    return F.array(half(0, first), half(1, words - first), other)


def with_shared_half(lines: DataFrame) -> DataFrame:
    """The lines that have a half in common with a different line (and few others), once for each such half."""
    keys = (in_units(lines).withColumn("key", F.explode(half_keys(F.col("kind"), F.col("line"), F.col("words"))))
            .select("doc_id", "line_no", "line", "h1", "h2", "kind", "words", "key.*"))
    bit = F.col("half").bitwiseAND(F.lit(FILTER_BITS - 1))
    shared = keys.groupBy("half").agg(F.min("h1").alias("low"), F.max("h1").alias("high")).where("low != high")
    parts = (shared.select((bit / PART_BITS).cast("int").alias("part"), (bit % PART_BITS).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bitmap")))
    place = (bit % PART_BITS).cast("int")
    byte = F.conv(F.hex(F.substring("bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (keys.withColumn("part", (bit / PART_BITS).cast("int")).join(F.broadcast(parts), "part")
            .where(F.getbit(byte, place % 8) == 1))


def near_repeats(lines: DataFrame) -> DataFrame:
    """(doc_id, line_no) of the first occurrence of every line that has an earlier one at most one edit away."""
    at = F.struct("doc_id", "line_no", "kind")
    found = kept(with_shared_half(lines).groupBy("h1", "h2", "kind").agg(
        F.min(at).alias("at"), F.first("line").alias("line"), F.first("words").alias("words"),
        F.min("side").alias("low"), F.max("side").alias("high")).select("at", "line", "words", "low", "high"))
    words = found.repartition("at").select("at", "words", "low", "high", F.posexplode(F.split("line", " ")).alias("i", "word")).withColumns({
        "from_start": F.xxhash64("i", "word"), "from_end": F.xxhash64(F.col("words") - F.col("i"), "word")})
    line = Window.partitionBy("at")
    before = line.orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    behind = line.orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, -1)
    sums = words.withColumns({"head": F.coalesce(F.bit_xor("from_start").over(before), F.lit(0)),
                              "tail": F.coalesce(F.bit_xor("from_end").over(behind), F.lit(0))})
    rest = F.col("words") - F.col("i")
    # An edit lies behind a first half that is shared, or before a last one.  (``words`` counts units of either kind.)
    middle = F.floor((F.col("words") - 1) / 2)
    sums = sums.where(((F.col("low") == 0) & (F.col("i") >= middle)) | ((F.col("high") == 1) & (F.col("i") <= middle + 1)))

    def variant(head: Column, tail: Column, first: Column, last: Column) -> Column:
        return F.struct(F.xxhash64("at.kind", head, tail, first, last).alias("variant"), first.alias("first"), last.alias("last"))

    head, tail, i = F.col("head"), F.col("tail"), F.col("i")
    inserted = F.array(variant(head, tail.bitwiseXOR(F.col("from_end")), i, rest))
    # A line one unit too short is only compared with longer ones, so it leaves out none.
    gaps = F.when(F.col("words") < LEAST_UNITS, inserted).otherwise(F.concat(F.array(variant(head, tail, i, rest - 1)), inserted))
    end = F.array(variant(head.bitwiseXOR(F.col("from_start")), F.lit(0).cast("long"), i + 1, F.lit(0)))
    keys = sums.select("at", F.explode(F.when(rest == 1, F.concat(gaps, end)).otherwise(gaps)).alias("v")).select("at", "v.*")
    earliest = keys.groupBy("variant").agg(F.min("at").alias("earlier"), F.max("at").alias("latest")).where("earlier != latest")
    pairs = keys.join(earliest, "variant").where("at > earlier").select("at", "earlier", "first", "last")
    texts = found.select("at", "line")
    both = pairs.join(texts, "at").join(texts.select(F.col("at").alias("earlier"), F.col("line").alias("other")), "earlier")

    def same(count: Column) -> Column:
        return (F.call_function("substring_index", F.col("line"), F.lit(" "), count)
                == F.call_function("substring_index", F.col("other"), F.lit(" "), count))

    return both.where(same(F.col("first")) & same(-F.col("last"))).select("at.doc_id", "at.line_no").distinct()


def repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no) of every line that goes."""
    lines = all_lines(docs)
    at = F.struct("doc_id", "line_no")
    places = lines.select("h1", "h2", at.alias("at"))
    firsts = (places.groupBy("h1", "h2").agg(F.min("at").alias("first"), F.max("at").alias("last"))
              .where("first != last").select("h1", "h2", "first"))
    equal = places.join(firsts, ["h1", "h2"]).where("at > first").select("at.*")
    return equal.unionByName(near_repeats(lines))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each ``text`` less its repeated lines."""
    gone = repeats(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("gone"))
    gone = gone.withColumnRenamed("doc_id", "of")
    rows = docs.select(carried(docs, "text"), F.col("doc_id").alias("id"), F.col("text").alias("old"))
    joined = rows.join(gone, F.col("id").eqNullSafe(F.col("of")), "left").withColumn("lines", F.split("old", "\n"))
    # What lies between two lines that go stays in one piece.
    pieces = F.transform(F.sequence(F.lit(0), F.size("gone")), lambda k: F.slice(
        "lines", F.coalesce(F.get("gone", k - 1), F.lit(-1)) + 2,
        F.coalesce(F.get("gone", k), F.size("lines")) - F.coalesce(F.get("gone", k - 1), F.lit(-1)) - 1))
    text = F.when(F.col("gone").isNull(), F.col("old")).otherwise(F.array_join(F.flatten(pieces), "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return without_repeated_lines(spark.read.parquet(table_path(data_dir, "documents")))
